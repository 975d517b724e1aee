-- Each change of a SKU's price between consecutive price-book intervals.
WITH o AS (
  SELECT *, row_number() OVER w AS rn, lag(current_corp_price) OVER w AS old_price
  FROM sku_price
  WINDOW w AS (PARTITION BY sku, sku_status_desc
               ORDER BY eff_start_datetime, eff_end_datetime NULLS LAST, current_corp_price NULLS FIRST)
)
SELECT sku, sku_status_desc, eff_start_datetime AS changed_at, old_price,
       current_corp_price AS new_price,
       CASE WHEN old_price <> 0 THEN (CAST(current_corp_price AS DOUBLE) - CAST(old_price AS DOUBLE))
                                     / CAST(old_price AS DOUBLE) * 100 END AS change_pct,
       CASE WHEN right(CAST(current_corp_price AS VARCHAR), 1) = '9' THEN 'Sale'
            WHEN right(CAST(current_corp_price AS VARCHAR), 2) = '93' THEN 'Clearance'
            WHEN right(CAST(current_corp_price AS VARCHAR), 2) = '83' THEN 'Super Clearance'
            WHEN right(CAST(current_corp_price AS VARCHAR), 2) = '73' THEN 'Outlet'
            ELSE 'Regular' END AS price_type
FROM o WHERE rn > 1 AND old_price IS DISTINCT FROM current_corp_price
