-- For each product, the ten partners most often viewed in the same visit.
WITH s AS (
  SELECT DISTINCT session_key, product FROM session_pageview
  WHERE page_template = 'prod_page' AND product IS NOT NULL
), p AS (
  SELECT a.product, b.product AS partner, count(*) AS sessions
  FROM s a JOIN s b ON a.session_key = b.session_key AND a.product <> b.product
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY sessions DESC, partner) AS rank FROM p
)
SELECT product, CAST(rank AS INTEGER) AS rank, partner, sessions FROM r WHERE rank <= 10
