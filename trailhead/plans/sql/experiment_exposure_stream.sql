-- First exposure per visitor and arm over all hits delivered to the stream.
WITH parsed AS (
  SELECT *, regexp_replace(visitor_id, '^\s+|\s+$', '', 'g') AS vid
  FROM hit_data
), valid AS (
  SELECT CASE WHEN regexp_full_match(vid, '[+-]?[0-9]+') THEN TRY_CAST(vid AS BIGINT) END AS visitor_key,
         post_evar43, date_time, date_key
  FROM parsed
  WHERE exclude_hit <= 0 AND hit_source NOT IN (5, 7, 8, 9)
)
SELECT visitor_key,
       CASE WHEN post_evar43 = 'StockBadgeControl' THEN 'CONTROL'
            WHEN post_evar43 = 'StockBadgeTest' THEN 'TEST' END AS experience,
       min(date_time) AS first_test_date_time
FROM valid
WHERE visitor_key IS NOT NULL
  AND date_key BETWEEN 20250209 AND 20250224
  AND starts_with(post_evar43, 'StockBadge')
GROUP BY 1, 2
