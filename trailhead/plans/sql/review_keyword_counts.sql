-- Word frequencies across the text of approved current reviews.
WITH cur AS (
  SELECT * EXCLUDE (moderation_status_desc),
         upper(regexp_replace(moderation_status_desc, '^\s+|\s+$', '', 'g')) AS moderation_status_desc
  FROM (SELECT DISTINCT * FROM sku_review)
  QUALIFY row_number() OVER (PARTITION BY sku_review_id ORDER BY last_modified_datetime DESC) = 1
), w AS (
  SELECT sku_review_id, unnest(regexp_extract_all(lower(review_text), '[\p{L}\p{Nd}''\-]+')) AS word
  FROM cur WHERE moderation_status_desc = 'APPROVED'
)
SELECT word, count(*) AS occurrences, count(DISTINCT sku_review_id) AS reviews FROM w GROUP BY 1
