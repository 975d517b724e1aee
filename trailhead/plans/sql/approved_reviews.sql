-- Approved current reviews of known course sessions.
WITH cur AS (
  SELECT * EXCLUDE (moderation_status_desc),
         upper(regexp_replace(moderation_status_desc, '^\s+|\s+$', '', 'g')) AS moderation_status_desc
  FROM (SELECT DISTINCT * FROM sku_review)
  QUALIFY row_number() OVER (PARTITION BY sku_review_id ORDER BY last_modified_datetime DESC) = 1
)
SELECT current_date AS refresh_date, a.sku_review_id, a.product AS courseid, a.sku AS sessionid,
       a.review_rating_nbr,
       CASE WHEN a.product_recommended_flag = 1 THEN 'True'
            WHEN a.product_recommended_flag = 0 THEN 'False' END AS product_recommended_flag
FROM cur a JOIN course_session c ON a.sku = c.sku
WHERE a.moderation_status_desc = 'APPROVED'
