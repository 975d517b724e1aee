-- Usable price rows with the number of other usable rows of the SKU and status overlapping them.
WITH u AS (
  SELECT * FROM sku_price
  WHERE current_corp_price > 0 AND (eff_end_datetime IS NULL OR eff_end_datetime >= eff_start_datetime)
)
SELECT u.sku, u.product, u.sku_status_desc, u.current_corp_price, u.eff_start_datetime, u.eff_end_datetime,
       (SELECT count(*) FROM u v
        WHERE v.sku = u.sku AND v.sku_status_desc = u.sku_status_desc
          AND (v.eff_end_datetime IS NULL OR v.eff_end_datetime >= u.eff_start_datetime)
          AND (u.eff_end_datetime IS NULL OR v.eff_start_datetime <= u.eff_end_datetime)) - 1 AS overlap_count
FROM u
