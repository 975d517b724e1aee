-- Sessions that added to cart but placed no order in the session, per first cart day.
WITH c AS (
  SELECT session_key, min(session_link_click_date_key) AS click_date_key FROM session_link_click
  WHERE starts_with(session_link_click_name, 'pdp_add to cart') GROUP BY 1
)
SELECT click_date_key, count(*) AS carted_sessions,
       CAST(sum(CASE WHEN session_key NOT IN (SELECT session_key FROM digital_demand) THEN 1 ELSE 0 END) AS BIGINT) AS abandoned_sessions,
       sum(CASE WHEN session_key NOT IN (SELECT session_key FROM digital_demand) THEN 1 ELSE 0 END) / count(*) AS abandonment_rate
FROM c GROUP BY 1
