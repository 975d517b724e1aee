-- Lines, demand and first and last order time per session over distinct order lines.
SELECT session_key, count(*) AS lines,
       CAST(sum(enterprise_demand_net_amt * customer_demand_line_qty) AS DECIMAL(38, 2)) AS demand,
       min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at
FROM (SELECT DISTINCT * FROM digital_demand)
GROUP BY 1
