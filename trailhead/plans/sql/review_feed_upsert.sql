-- Latest delivery of each review id, status trimmed and upper-cased.
WITH cur AS (
  SELECT * EXCLUDE (moderation_status_desc),
         upper(regexp_replace(moderation_status_desc, '^\s+|\s+$', '', 'g')) AS moderation_status_desc
  FROM (SELECT DISTINCT * FROM sku_review)
  QUALIFY row_number() OVER (PARTITION BY sku_review_id ORDER BY last_modified_datetime DESC) = 1
)
SELECT sku_review_id, product, sku, review_title, review_text, review_pre_class_additional_info_text,
       review_class_change_suggestion_text, review_rating_nbr, product_recommended_flag,
       review_class_instructor_feedback_text, review_deep_linked_url, moderation_status_desc,
       submitted_datetime, last_modified_datetime, tags
FROM cur
