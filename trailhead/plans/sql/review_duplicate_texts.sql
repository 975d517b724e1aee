-- Normalised review texts shared by two or more current reviews.
WITH cur AS (
  SELECT * EXCLUDE (moderation_status_desc),
         upper(regexp_replace(moderation_status_desc, '^\s+|\s+$', '', 'g')) AS moderation_status_desc
  FROM (SELECT DISTINCT * FROM sku_review)
  QUALIFY row_number() OVER (PARTITION BY sku_review_id ORDER BY last_modified_datetime DESC) = 1
), t AS (
  SELECT sku_review_id, trim(regexp_replace(lower(review_text), '\s+', ' ', 'g')) AS normalized_text FROM cur
)
SELECT normalized_text, count(DISTINCT sku_review_id) AS reviews, min(sku_review_id) AS first_review_id
FROM t WHERE normalized_text IS NOT NULL AND normalized_text <> ''
GROUP BY 1 HAVING count(DISTINCT sku_review_id) >= 2
