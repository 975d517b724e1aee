-- One row per visit with what the other tables say of it.
SELECT s.session_key, s.visitor_key, s.session_start_date_key, s.session_start_datetime, s.device_type, s.session_bot_flag,
  (SELECT count(DISTINCT clickstream_visit_page_num) FROM session_pageview p WHERE p.session_key = s.session_key) AS pages,
  (SELECT arg_min(page_name, clickstream_visit_page_num) FROM session_pageview p WHERE p.session_key = s.session_key) AS entry_page_name,
  (SELECT arg_max(page_name, clickstream_visit_page_num) FROM session_pageview p WHERE p.session_key = s.session_key) AS exit_page_name,
  (SELECT count(DISTINCT clickstream_visit_page_num) FROM session_search p WHERE p.session_key = s.session_key) AS searches,
  (SELECT count(DISTINCT product) FROM session_pageview p WHERE p.session_key = s.session_key AND page_template = 'prod_page') AS products_viewed,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM session_link_click) p
   WHERE p.session_key = s.session_key AND starts_with(session_link_click_name, 'pdp_add to cart')) AS cart_clicks,
  (SELECT count(DISTINCT order_id) FROM digital_demand p WHERE p.session_key = s.session_key) AS orders,
  CAST(coalesce((SELECT sum(enterprise_demand_net_amt * customer_demand_line_qty) FROM (SELECT DISTINCT * FROM digital_demand) p
                 WHERE p.session_key = s.session_key), 0) AS decimal(38, 2)) AS demand
FROM (SELECT DISTINCT session_key, visitor_key, session_start_date_key, session_start_datetime, device_type, session_bot_flag
      FROM clickstream_session) s
