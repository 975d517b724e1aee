-- Latest search-reached view per visitor, page and product, whether a cart
-- followed it, and the first order of the product strictly after it.
WITH v AS (
  SELECT * FROM session_pageview
  WHERE page_template = 'prod_page'
    AND (previous_page_name LIKE 'nav_search%' OR previous_page_name LIKE 'user_search%')
    AND session_start_date_key BETWEEN 20250209 AND 20250224
), c AS (
  SELECT visitor_key, substr(product_list, 2) AS product, session_link_click_datetime AS ts
  FROM session_link_click
  WHERE session_link_click_name LIKE 'pdp_add to cart%'
    AND session_link_click_date_key BETWEEN 20250209 AND 20250224
), vc AS (
  SELECT DISTINCT v.visitor_key, v.session_pageview_datetime, v.page_name, v.product AS pdp_product,
         CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.visitor_key = v.visitor_key AND c.product = v.product
                                            AND c.ts > v.session_pageview_datetime)
              THEN v.product END AS atc_product
  FROM v
), g AS (
  SELECT visitor_key, page_name, pdp_product, max(session_pageview_datetime) AS last_view_datetime
  FROM vc GROUP BY 1, 2, 3
), gc AS (
  SELECT g.*,
         CASE WHEN EXISTS (SELECT 1 FROM vc WHERE vc.visitor_key = g.visitor_key
                             AND vc.page_name = g.page_name
                             AND vc.pdp_product IS NOT DISTINCT FROM g.pdp_product
                             AND vc.session_pageview_datetime = g.last_view_datetime
                             AND vc.atc_product IS NOT NULL) THEN 1 ELSE 0 END AS carted
  FROM g
), o AS (
  SELECT visitor_key, order_date_key, order_datetime, product,
         CAST(sum(enterprise_demand_net_amt * customer_demand_line_qty) AS DECIMAL(38, 2)) AS demand,
         CAST(sum(customer_demand_cogs_amt * customer_demand_line_qty) AS DECIMAL(38, 2)) AS cogs
  FROM digital_demand
  WHERE order_date_key BETWEEN 20250209 AND 20250224
  GROUP BY 1, 2, 3, 4
), m AS (
  SELECT gc.*, o.order_datetime, o.demand, o.cogs,
         row_number() OVER (PARTITION BY gc.visitor_key, gc.page_name, gc.pdp_product
                            ORDER BY o.order_datetime, o.order_date_key) AS rn
  FROM gc LEFT JOIN o ON o.visitor_key = gc.visitor_key AND o.product = gc.pdp_product
                     AND o.order_datetime > gc.last_view_datetime
)
SELECT visitor_key, page_name, pdp_product, last_view_datetime, carted,
       order_datetime AS ordered_datetime, demand, cogs
FROM m WHERE rn = 1
