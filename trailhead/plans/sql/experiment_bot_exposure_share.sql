-- Share of each arm's cohort visitors with a bot session in the experiment window.
WITH parsed AS (
  SELECT *, regexp_replace(visitor_id, '^\s+|\s+$', '', 'g') AS vid
  FROM hit_data
), valid AS (
  SELECT CASE WHEN regexp_full_match(vid, '[+-]?[0-9]+') THEN TRY_CAST(vid AS BIGINT) END AS visitor_key,
         post_evar43, date_time, date_key
  FROM parsed
  WHERE exclude_hit <= 0 AND hit_source NOT IN (5, 7, 8, 9)
), exposure AS (
  SELECT visitor_key,
         CASE WHEN post_evar43 = 'StockBadgeControl' THEN 'CONTROL'
              WHEN post_evar43 = 'StockBadgeTest' THEN 'TEST' END AS experience,
         min(date_time) AS first_test_date_time
  FROM valid
  WHERE visitor_key IS NOT NULL
    AND date_key BETWEEN 20250209 AND 20250224
    AND starts_with(post_evar43, 'StockBadge')
  GROUP BY 1, 2
), cohort AS (
  SELECT * FROM exposure
  WHERE visitor_key IN (SELECT visitor_key FROM exposure GROUP BY 1 HAVING count(DISTINCT experience) = 1)
), known AS (
  SELECT * FROM cohort WHERE experience IS NOT NULL
)
SELECT experience, count(DISTINCT visitor_key) AS visitors,
       count(DISTINCT CASE WHEN visitor_key IN (
           SELECT visitor_key FROM clickstream_session
           WHERE session_bot_flag = 1 AND session_start_date BETWEEN DATE '2025-02-09' AND DATE '2025-02-24')
         THEN visitor_key END) AS bot_visitors,
       count(DISTINCT CASE WHEN visitor_key IN (
           SELECT visitor_key FROM clickstream_session
           WHERE session_bot_flag = 1 AND session_start_date BETWEEN DATE '2025-02-09' AND DATE '2025-02-24')
         THEN visitor_key END) / count(DISTINCT visitor_key) AS bot_share
FROM known GROUP BY 1
