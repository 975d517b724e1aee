-- Per course: approved reviews, mean stars, recommendation share, mean instructor rating.
WITH cur AS (
  SELECT * EXCLUDE (moderation_status_desc),
         upper(regexp_replace(moderation_status_desc, '^\s+|\s+$', '', 'g')) AS moderation_status_desc
  FROM (SELECT DISTINCT * FROM sku_review)
  QUALIFY row_number() OVER (PARTITION BY sku_review_id ORDER BY last_modified_datetime DESC) = 1
), approved AS (
  SELECT a.* FROM cur a WHERE a.moderation_status_desc = 'APPROVED' AND a.sku IN (SELECT sku FROM course_session)
), features AS (
  SELECT sku_review_id, avg(CASE WHEN feature_id = 'RateYourInstructor' THEN rating END) AS instructor_rating
  FROM sku_review_feature_rating GROUP BY 1
)
SELECT a.product AS courseid, count(*) AS reviews, avg(a.review_rating_nbr) AS avg_rating,
       count(*) FILTER (WHERE a.product_recommended_flag = 1)
         / nullif(count(*) FILTER (WHERE a.product_recommended_flag IN (0, 1)), 0) AS recommend_share,
       avg(f.instructor_rating) AS avg_instructor_rating
FROM approved a LEFT JOIN features f USING (sku_review_id) GROUP BY 1
