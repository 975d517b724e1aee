-- Per day and shown product: price range, mean price and SKUs per price type.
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
), pairs AS (
  SELECT DISTINCT session_pageview_date, session_pageview_date_key, product
  FROM slots WHERE search_slot_number <= 30
), priced AS (
  SELECT p.session_pageview_date, p.session_pageview_date_key, p.product, s.sku, s.sku_status_desc,
         s.current_corp_price, s.eff_start_datetime, s.eff_end_datetime,
         CASE WHEN right(CAST(s.current_corp_price AS VARCHAR), 1) = '9' THEN 'Sale'
              WHEN right(CAST(s.current_corp_price AS VARCHAR), 2) = '93' THEN 'Clearance'
              WHEN right(CAST(s.current_corp_price AS VARCHAR), 2) = '83' THEN 'Super Clearance'
              WHEN right(CAST(s.current_corp_price AS VARCHAR), 2) = '73' THEN 'Outlet'
              ELSE 'Regular' END AS price_type
  FROM pairs p JOIN sku_price s ON s.product = p.product
   AND s.eff_start_datetime <= CAST(p.session_pageview_date AS TIMESTAMP)
   AND CAST(p.session_pageview_date AS TIMESTAMP) <= s.eff_end_datetime
)
SELECT session_pageview_date, session_pageview_date_key, product,
         min(current_corp_price) AS min_sku_price, max(current_corp_price) AS max_sku_price,
         -- mean rounded half away from zero to 6 decimals, in exact integer arithmetic
         CAST(CAST(CASE WHEN sum(current_corp_price) >= 0
                   THEN (CAST(sum(current_corp_price * 100) AS HUGEINT) * 20000 + count(current_corp_price)) // (2 * count(current_corp_price))
                   ELSE -((-CAST(sum(current_corp_price * 100) AS HUGEINT) * 20000 + count(current_corp_price)) // (2 * count(current_corp_price))) END
              AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(38, 6)) AS DECIMAL(16, 6)) AS avg_sku_price,
         count(DISTINCT sku) AS total_sku,
         count(DISTINCT CASE WHEN price_type = 'Sale' THEN sku END) AS sale_sku,
         count(DISTINCT CASE WHEN price_type = 'Super Clearance' THEN sku END) AS super_clearance_sku,
         count(DISTINCT CASE WHEN price_type = 'Clearance' THEN sku END) AS clearance_sku,
         count(DISTINCT CASE WHEN price_type = 'Regular' THEN sku END) AS regular_sku,
         count(DISTINCT CASE WHEN price_type = 'Outlet' THEN sku END) AS outlet_sku
  FROM priced GROUP BY 1, 2, 3
