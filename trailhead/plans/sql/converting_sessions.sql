-- Distinct sessions with an identified order of each product per order day.
SELECT product, order_date_key, count(DISTINCT session_key) AS sessions_convert
FROM digital_demand
WHERE order_date_key BETWEEN 20250105 AND 20250329 AND order_id IS NOT NULL
GROUP BY 1, 2
