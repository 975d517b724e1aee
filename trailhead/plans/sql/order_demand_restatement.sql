-- Daily demand, cost, lines and orders per order date key and product over distinct lines.
SELECT order_date_key, product,
       CAST(sum(enterprise_demand_net_amt * customer_demand_line_qty) AS DECIMAL(38, 2)) AS demand,
       CAST(sum(customer_demand_cogs_amt * customer_demand_line_qty) AS DECIMAL(38, 2)) AS cogs,
       count(*) AS lines, count(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT * FROM digital_demand)
GROUP BY 1, 2
