-- Mean instructor rating of approved reviews per district and session start month.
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
SELECT c.district_id, CAST(date_trunc('month', c.start_datetime) AS DATE) AS month,
       count(*) AS reviews, avg(f.instructor_rating) AS avg_instructor_rating
FROM approved a JOIN features f USING (sku_review_id) JOIN course_session c ON a.sku = c.sku
WHERE f.instructor_rating IS NOT NULL GROUP BY 1, 2
