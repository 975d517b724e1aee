-- Market label and size class of every course session.
SELECT sku,
       CASE WHEN market_name IS NOT NULL THEN market_name ELSE sponsor_store_name END AS market_store_combo,
       CASE WHEN marketsizeid = 1 OR sponsor_store_name IS NOT NULL THEN 'Small'
            WHEN marketsizeid = 4 THEN 'X-Large'
            WHEN marketsizeid = 3 THEN 'Large'
            WHEN marketsizeid = 2 THEN 'Medium' END AS market_size,
       storenbr, marketsizeid
FROM course_session
