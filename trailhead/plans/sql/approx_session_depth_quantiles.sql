-- Nearest-rank median, 90th and 99th percentile of visit depth per device.
WITH d AS (
  SELECT session_key, count(DISTINCT clickstream_visit_page_num) AS depth FROM session_pageview GROUP BY 1
), j AS (
  SELECT s.device_type, d.depth,
         row_number() OVER (PARTITION BY s.device_type ORDER BY d.depth) AS rn,
         count(*) OVER (PARTITION BY s.device_type) AS n
  FROM d JOIN (SELECT DISTINCT session_key, device_type FROM clickstream_session) s USING (session_key)
)
SELECT device_type,
       CAST(max(CASE WHEN rn = ceil(0.5 * n) THEN depth END) AS INTEGER) AS p50,
       CAST(max(CASE WHEN rn = ceil(0.9 * n) THEN depth END) AS INTEGER) AS p90,
       CAST(max(CASE WHEN rn = ceil(0.99 * n) THEN depth END) AS INTEGER) AS p99
FROM j GROUP BY 1
