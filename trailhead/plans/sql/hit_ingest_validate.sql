-- Valid raw hits with the visitor key parsed from the visitor id (bag semantics).
WITH parsed AS (
  SELECT *, regexp_replace(visitor_id, '^\s+|\s+$', '', 'g') AS vid FROM hit_data
)
SELECT TRY_CAST(vid AS BIGINT) AS visitor_key, post_evar43, date_time, date_key, hit_source, page_url
FROM parsed
WHERE exclude_hit <= 0 AND hit_source NOT IN (5, 7, 8, 9)
  AND regexp_full_match(vid, '[+-]?[0-9]+') AND TRY_CAST(vid AS BIGINT) IS NOT NULL
