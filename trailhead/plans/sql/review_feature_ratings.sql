-- Mean answer per review to each rating question.
WITH features AS (
  SELECT sku_review_id,
         avg(CASE WHEN feature_id = 'RateYourInstructor' THEN rating END) AS instructor_rating,
         avg(CASE WHEN feature_id = 'SkillLevelFit' THEN rating END) AS skill_rating,
         avg(CASE WHEN feature_id = 'MetExpectations' THEN rating END) AS expectations_rating,
         avg(CASE WHEN feature_id = 'RateTheLocation' THEN rating END) AS location_rating,
         'Poor(1)-Excellent(' || max(CASE WHEN feature_id = 'RateYourInstructor' THEN rating_range END) || ')' AS instructor_rating_range,
         min(CASE WHEN feature_id = 'SkillLevelFit' THEN low_range_desc END) || '(1)-'
           || max(CASE WHEN feature_id = 'SkillLevelFit' THEN high_range_desc END) || '('
           || max(CASE WHEN feature_id = 'SkillLevelFit' THEN rating_range END) || ')' AS skill_rating_range,
         min(CASE WHEN feature_id = 'MetExpectations' THEN low_range_desc END) || '(1)-'
           || max(CASE WHEN feature_id = 'MetExpectations' THEN high_range_desc END) || '('
           || max(CASE WHEN feature_id = 'MetExpectations' THEN rating_range END) || ')' AS expectations_rating_range,
         'Poor(1)-Excellent(' || max(CASE WHEN feature_id = 'RateTheLocation' THEN rating_range END) || ')' AS location_rating_range
  FROM sku_review_feature_rating GROUP BY 1
)
SELECT sku_review_id, instructor_rating, skill_rating, expectations_rating, location_rating FROM features
