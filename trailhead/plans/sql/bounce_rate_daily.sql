-- Share of human sessions with a single page view, per start day and device.
WITH s AS (
  SELECT DISTINCT session_key, session_start_date_key, device_type FROM clickstream_session
  WHERE session_bot_flag IS DISTINCT FROM 1
), d AS (
  SELECT session_key, count(DISTINCT clickstream_visit_page_num) AS depth FROM session_pageview GROUP BY 1
)
SELECT session_start_date_key, device_type, count(*) AS sessions,
       CAST(sum(CASE WHEN depth = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bounces,
       sum(CASE WHEN depth = 1 THEN 1 ELSE 0 END) / count(*) AS bounce_rate
FROM s JOIN d USING (session_key) GROUP BY 1, 2
