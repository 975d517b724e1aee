-- Row counts, repeated deliveries and missing keys per clickstream table.
SELECT 'hit_data' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM hit_data)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hit_data)) AS repeated_rows,
       count(*) FILTER (WHERE visitor_id IS NULL) AS null_key_rows
FROM hit_data
UNION ALL
SELECT 'clickstream_session' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM clickstream_session)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clickstream_session)) AS repeated_rows,
       count(*) FILTER (WHERE session_key IS NULL) AS null_key_rows
FROM clickstream_session
UNION ALL
SELECT 'session_pageview' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM session_pageview)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM session_pageview)) AS repeated_rows,
       count(*) FILTER (WHERE session_key IS NULL) AS null_key_rows
FROM session_pageview
UNION ALL
SELECT 'session_search' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM session_search)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM session_search)) AS repeated_rows,
       count(*) FILTER (WHERE session_key IS NULL) AS null_key_rows
FROM session_search
UNION ALL
SELECT 'session_link_click' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM session_link_click)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM session_link_click)) AS repeated_rows,
       count(*) FILTER (WHERE session_key IS NULL) AS null_key_rows
FROM session_link_click
UNION ALL
SELECT 'digital_demand' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM digital_demand)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM digital_demand)) AS repeated_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_key_rows
FROM digital_demand
