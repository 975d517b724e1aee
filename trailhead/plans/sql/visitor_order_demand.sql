-- Demand and cost per visitor, order date key, order time and product.
SELECT visitor_key, order_date_key, order_datetime, product,
       CAST(sum(enterprise_demand_net_amt * customer_demand_line_qty) AS DECIMAL(38, 2)) AS demand,
       CAST(sum(customer_demand_cogs_amt * customer_demand_line_qty) AS DECIMAL(38, 2)) AS cogs
FROM digital_demand
WHERE order_date_key BETWEEN 20250209 AND 20250224
GROUP BY 1, 2, 3, 4
