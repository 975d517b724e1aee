-- First visit position and repeat count of plain first-page category searches.
SELECT session_key, session_search_date_key, page_template AS search_type,
       navigation_search_term AS search_term, page_name_key,
       count(DISTINCT clickstream_visit_page_num) AS count_times,
       min(clickstream_visit_page_num) AS first_time
FROM session_search
WHERE session_search_date_key BETWEEN 20250105 AND 20250329
  AND search_refinement_type = ''
  AND search_page_num = 1
  AND navigation_category_type = 'cat'
  AND page_template = 'nav_search'
  AND user_search_results_returned_count > 0
GROUP BY 1, 2, 3, 4, 5
