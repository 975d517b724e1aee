-- Visits rebuilt from valid hits: a gap of more than 30 minutes starts a new visit.
WITH parsed AS (
  SELECT *, regexp_replace(visitor_id, '^\s+|\s+$', '', 'g') AS vid
  FROM hit_data
), valid AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(vid, '[+-]?[0-9]+') THEN TRY_CAST(vid AS BIGINT) END AS visitor_key,
         post_evar43, date_time, date_key, hit_source, page_url
  FROM parsed
  WHERE exclude_hit <= 0 AND hit_source NOT IN (5, 7, 8, 9)
    AND regexp_full_match(vid, '[+-]?[0-9]+') AND TRY_CAST(vid AS BIGINT) IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN lag(date_time) OVER w IS NULL
                   OR date_time > lag(date_time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS start
  FROM valid WINDOW w AS (PARTITION BY visitor_key ORDER BY date_time)
), numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY visitor_key ORDER BY date_time, start DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_number
  FROM marked
)
SELECT visitor_key, CAST(visit_number AS INTEGER) AS visit_number, min(date_time) AS visit_start,
       max(date_time) AS visit_end, count(*) AS hits, count(DISTINCT page_url) AS distinct_pages
FROM numbered GROUP BY 1, 2
