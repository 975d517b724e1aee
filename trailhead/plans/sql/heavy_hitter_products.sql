-- Products with at least 0.5% of all product page views (exact counts).
WITH v AS (SELECT product FROM session_pageview WHERE page_template = 'prod_page' AND product IS NOT NULL)
SELECT product, count(*) AS views FROM v GROUP BY 1
HAVING count(*) >= 0.005 * (SELECT count(*) FROM v)
