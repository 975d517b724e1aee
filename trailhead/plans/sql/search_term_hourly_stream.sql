-- Searches and sessions per normalised term and hour of the matching page view.
WITH v AS (
  SELECT DISTINCT session_key, clickstream_visit_page_num, page_name_key, session_pageview_datetime
  FROM session_pageview
), k AS (
  SELECT lower(regexp_replace(s.navigation_search_term, '^\s+|\s+$', '', 'g')) AS search_term,
         date_trunc('hour', v.session_pageview_datetime) AS hour_start,
         s.session_key, s.clickstream_visit_page_num
  FROM session_search s JOIN v USING (session_key, clickstream_visit_page_num, page_name_key)
)
SELECT search_term, hour_start,
       count(DISTINCT CAST(session_key AS VARCHAR) || ':' || CAST(clickstream_visit_page_num AS VARCHAR)) AS searches,
       count(DISTINCT session_key) AS sessions
FROM k GROUP BY 1, 2
