-- Visitors by number of human visits in the span.
WITH v AS (
  SELECT visitor_key, count(DISTINCT session_key) AS visits FROM clickstream_session
  WHERE session_bot_flag IS DISTINCT FROM 1 GROUP BY 1
), b AS (
  SELECT CASE WHEN visits >= 5 THEN '5+' ELSE CAST(visits AS VARCHAR) END AS bucket, count(*) AS visitors
  FROM v GROUP BY 1
)
SELECT bucket, visitors, visitors / sum(visitors) OVER () AS share FROM b
