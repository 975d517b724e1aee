-- Searches and sessions per day, device, refinement and sort; nulls form their own groups.
WITH s AS (
  SELECT DISTINCT session_key, clickstream_visit_page_num, session_search_date_key, device_type,
         search_refinement_type, search_sort_type FROM session_search
)
SELECT session_search_date_key, device_type, search_refinement_type, search_sort_type,
       count(*) AS searches, count(DISTINCT session_key) AS sessions
FROM s GROUP BY 1, 2, 3, 4
