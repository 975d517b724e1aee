-- Per search day and normalised term: searches, searching sessions, sessions whose next page
-- was a listed product's page, and sessions that ordered a listed product later that session.
WITH s AS (
  SELECT DISTINCT session_key, clickstream_visit_page_num, page_name_key, session_search_date_key,
         lower(regexp_replace(navigation_search_term, '^\s+|\s+$', '', 'g')) AS search_term
  FROM session_search WHERE session_search_date_key BETWEEN 20250105 AND 20250329
), v AS (
  SELECT DISTINCT session_key, clickstream_visit_page_num, page_name_key, product_list,
         session_pageview_datetime
  FROM session_pageview
), j AS (
  SELECT s.*, v.session_pageview_datetime,
         list_transform(string_split(v.product_list, ','),
                        lambda x: CASE WHEN instr(x, ';') > 0 THEN substr(x, instr(x, ';') + 1, 6) ELSE '' END) AS prods
  FROM s LEFT JOIN v USING (session_key, clickstream_visit_page_num, page_name_key)
), f AS (
  SELECT session_key, clickstream_visit_page_num, page_name_key, session_search_date_key, search_term,
         max(CASE WHEN EXISTS (SELECT 1 FROM session_pageview p
                               WHERE p.session_key = j.session_key
                                 AND p.clickstream_visit_page_num = j.clickstream_visit_page_num + 1
                                 AND p.page_template = 'prod_page' AND list_contains(j.prods, p.product))
                  THEN 1 ELSE 0 END) AS clicked,
         max(CASE WHEN EXISTS (SELECT 1 FROM digital_demand d
                               WHERE d.session_key = j.session_key
                                 AND d.order_datetime >= j.session_pageview_datetime
                                 AND list_contains(j.prods, d.product))
                  THEN 1 ELSE 0 END) AS ordered
  FROM j GROUP BY 1, 2, 3, 4, 5
)
SELECT session_search_date_key, search_term, count(*) AS searches,
       count(DISTINCT session_key) AS sessions,
       count(DISTINCT CASE WHEN clicked = 1 THEN session_key END) AS click_sessions,
       count(DISTINCT CASE WHEN ordered = 1 THEN session_key END) AS order_sessions,
       count(DISTINCT CASE WHEN clicked = 1 THEN session_key END) / count(DISTINCT session_key) AS click_rate,
       count(DISTINCT CASE WHEN ordered = 1 THEN session_key END) / count(DISTINCT session_key) AS order_rate
FROM f GROUP BY 1, 2
