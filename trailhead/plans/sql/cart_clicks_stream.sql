-- Distinct add-to-cart clicks per product in ten-minute windows aligned to the hour.
WITH c AS (
  SELECT DISTINCT session_key, session_link_click_datetime, session_link_click_name,
         substr(product_list, 2) AS product
  FROM session_link_click WHERE starts_with(session_link_click_name, 'pdp_add to cart')
)
SELECT time_bucket(INTERVAL 10 MINUTE, session_link_click_datetime) AS window_start, product,
       count(*) AS clicks
FROM c GROUP BY 1, 2
