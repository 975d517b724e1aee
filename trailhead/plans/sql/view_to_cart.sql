-- Search-reached product views with a strictly later cart of the product and
-- whether the viewed page was the session's exit page.
WITH v AS (
  SELECT * FROM session_pageview
  WHERE page_template = 'prod_page'
    AND (previous_page_name LIKE 'nav_search%' OR previous_page_name LIKE 'user_search%')
    AND session_start_date_key BETWEEN 20250209 AND 20250224
), c AS (
  SELECT visitor_key, substr(product_list, 2) AS product, session_link_click_datetime AS ts
  FROM session_link_click
  WHERE session_link_click_name LIKE 'pdp_add to cart%'
    AND session_link_click_date_key BETWEEN 20250209 AND 20250224
), e AS (
  SELECT session_key, exit_page_key FROM clickstream_session
  WHERE session_start_date_key BETWEEN 20250209 AND 20250224
)
SELECT DISTINCT v.visitor_key, v.session_pageview_datetime, v.previous_page_name,
       v.previous_page_name_key, v.page_name, v.product AS pdp_product,
       CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.visitor_key = v.visitor_key AND c.product = v.product
                                          AND c.ts > v.session_pageview_datetime)
            THEN v.product END AS atc_product,
       CASE WHEN EXISTS (SELECT 1 FROM e WHERE e.session_key = v.session_key
                                          AND e.exit_page_key = v.page_name_key)
            THEN 1 ELSE 0 END AS pdp_exit_flag
FROM v
