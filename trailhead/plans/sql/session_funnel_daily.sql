-- Human sessions reaching search, product page, add to cart and order.
WITH s AS (
  SELECT DISTINCT session_key, session_start_date_key, device_type FROM clickstream_session
  WHERE session_bot_flag IS DISTINCT FROM 1
)
SELECT session_start_date_key, device_type, count(*) AS sessions,
  CAST(sum(CASE WHEN session_key IN (SELECT session_key FROM session_pageview WHERE page_template IN ('nav_search', 'user_search')) THEN 1 ELSE 0 END) AS BIGINT) AS searched,
  CAST(sum(CASE WHEN session_key IN (SELECT session_key FROM session_pageview WHERE page_template = 'prod_page') THEN 1 ELSE 0 END) AS BIGINT) AS viewed,
  CAST(sum(CASE WHEN session_key IN (SELECT session_key FROM session_link_click WHERE starts_with(session_link_click_name, 'pdp_add to cart')) THEN 1 ELSE 0 END) AS BIGINT) AS carted,
  CAST(sum(CASE WHEN session_key IN (SELECT session_key FROM digital_demand) THEN 1 ELSE 0 END) AS BIGINT) AS ordered
FROM s GROUP BY 1, 2
