-- Ordered product pairs bought in one order at least twice, with support and confidence.
WITH b AS (SELECT DISTINCT order_id, product FROM digital_demand WHERE order_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
pa AS (SELECT product, count(*) AS oa FROM b GROUP BY 1),
p AS (
  SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product <> y.product
  GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, p.orders, p.orders / n.n AS support, p.orders / pa.oa AS confidence
FROM p JOIN pa ON pa.product = p.product_a, n
WHERE p.orders >= 2
