-- How often each page template is the last view of its visit.
WITH v AS (SELECT DISTINCT session_key, clickstream_visit_page_num, page_template FROM session_pageview),
m AS (SELECT session_key, max(clickstream_visit_page_num) AS last FROM v GROUP BY 1)
SELECT page_template, count(*) AS views,
       CAST(sum(CASE WHEN clickstream_visit_page_num = last THEN 1 ELSE 0 END) AS BIGINT) AS exits,
       sum(CASE WHEN clickstream_visit_page_num = last THEN 1 ELSE 0 END) / count(*) AS exit_rate
FROM v JOIN m USING (session_key) GROUP BY 1
