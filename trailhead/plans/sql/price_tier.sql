-- Every price-book row with the price type read from the printed price.
SELECT sku, product, sku_status_desc, current_corp_price, eff_start_datetime, eff_end_datetime,
       CASE WHEN right(CAST(current_corp_price AS VARCHAR), 1) = '9' THEN 'Sale'
            WHEN right(CAST(current_corp_price AS VARCHAR), 2) = '93' THEN 'Clearance'
            WHEN right(CAST(current_corp_price AS VARCHAR), 2) = '83' THEN 'Super Clearance'
            WHEN right(CAST(current_corp_price AS VARCHAR), 2) = '73' THEN 'Outlet'
            ELSE 'Regular' END AS price_type
FROM sku_price
