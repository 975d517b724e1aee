-- Price in force at each day's last instant per SKU and status, 2025-01-05..2025-03-29.
WITH days AS (
  SELECT CAST(d AS DATE) AS price_date FROM generate_series(TIMESTAMP '2025-01-05', TIMESTAMP '2025-03-29', INTERVAL 1 DAY) t(d)
), m AS (
  SELECT p.*, days.price_date,
         row_number() OVER (PARTITION BY p.sku, p.sku_status_desc, days.price_date
                            ORDER BY p.eff_start_datetime DESC, p.eff_end_datetime IS NULL DESC,
                                     p.eff_end_datetime DESC, p.current_corp_price DESC NULLS LAST,
                                     p.product DESC) AS rn
  FROM sku_price p JOIN days
    ON p.eff_start_datetime <= CAST(days.price_date AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND
   AND (p.eff_end_datetime IS NULL
        OR p.eff_end_datetime >= CAST(days.price_date AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)
)
SELECT sku, sku_status_desc, price_date, product, current_corp_price,
       CASE WHEN right(CAST(current_corp_price AS VARCHAR), 1) = '9' THEN 'Sale'
            WHEN right(CAST(current_corp_price AS VARCHAR), 2) = '93' THEN 'Clearance'
            WHEN right(CAST(current_corp_price AS VARCHAR), 2) = '83' THEN 'Super Clearance'
            WHEN right(CAST(current_corp_price AS VARCHAR), 2) = '73' THEN 'Outlet'
            ELSE 'Regular' END AS price_type
FROM m WHERE rn = 1
