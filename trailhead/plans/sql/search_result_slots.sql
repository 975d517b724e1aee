-- Every product listed on first search result views, with slot and grid cell.
WITH f AS (
  SELECT session_key, session_search_date_key, page_template AS search_type,
         navigation_search_term AS search_term, page_name_key,
         min(clickstream_visit_page_num) AS first_time
  FROM session_search
  WHERE session_search_date_key BETWEEN 20250105 AND 20250329
    AND search_refinement_type = '' AND search_page_num = 1
    AND navigation_category_type = 'cat' AND page_template = 'nav_search'
    AND user_search_results_returned_count > 0
  GROUP BY 1, 2, 3, 4, 5
), j AS (
  SELECT a.session_key, a.clickstream_visit_page_num, a.session_pageview_date_key,
         a.session_pageview_date, a.page_name_key, f.search_type, f.search_term,
         string_split(a.product_list, ',') AS entries
  FROM session_pageview a
  JOIN f ON a.session_key = f.session_key AND a.clickstream_visit_page_num = f.first_time
        AND a.session_pageview_date_key = f.session_search_date_key AND a.page_name_key = f.page_name_key
  WHERE a.session_start_date_key BETWEEN 20250105 AND 20250329 AND a.product_list IS NOT NULL
), x AS (
  SELECT j.* EXCLUDE (entries), entries[slot] AS entry, CAST(slot AS INTEGER) AS search_slot_number
  FROM j, LATERAL (SELECT unnest(range(1, len(j.entries) + 1)) AS slot)
), slots AS (
  SELECT session_key, clickstream_visit_page_num, session_pageview_date_key, session_pageview_date,
         page_name_key, search_type, search_term,
         CASE WHEN instr(entry, ';') > 0 THEN substr(entry, instr(entry, ';') + 1, 6) ELSE '' END AS product,
         search_slot_number,
         CAST(CASE WHEN search_slot_number BETWEEN 1 AND 30 THEN (search_slot_number - 1) // 3 + 1 END AS INTEGER) AS row_id,
         CAST(CASE WHEN search_slot_number BETWEEN 1 AND 30 THEN (search_slot_number - 1) % 3 + 1 END AS INTEGER) AS column_id
  FROM x
)
SELECT * FROM slots
