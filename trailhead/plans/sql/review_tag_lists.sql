-- Pros, cons and reasons for attending of each current review.
WITH cur AS (
  SELECT * EXCLUDE (moderation_status_desc),
         upper(regexp_replace(moderation_status_desc, '^\s+|\s+$', '', 'g')) AS moderation_status_desc
  FROM (SELECT DISTINCT * FROM sku_review)
  QUALIFY row_number() OVER (PARTITION BY sku_review_id ORDER BY last_modified_datetime DESC) = 1
)
SELECT sku_review_id,
       CASE WHEN len(list_distinct(list_transform(list_filter(tags, lambda x: x.dimension_id = 'Pros' AND x.tag_text IS NOT NULL), lambda x: x.tag_text))) > 0
            THEN array_to_string(list_sort(list_distinct(list_transform(list_filter(tags, lambda x: x.dimension_id = 'Pros' AND x.tag_text IS NOT NULL), lambda x: x.tag_text))), '; ') END AS pros,
       CASE WHEN len(list_distinct(list_transform(list_filter(tags, lambda x: x.dimension_id = 'Cons' AND x.tag_text IS NOT NULL), lambda x: x.tag_text))) > 0
            THEN array_to_string(list_sort(list_distinct(list_transform(list_filter(tags, lambda x: x.dimension_id = 'Cons' AND x.tag_text IS NOT NULL), lambda x: x.tag_text))), '; ') END AS cons,
       CASE WHEN len(list_distinct(list_transform(list_filter(tags, lambda x: x.dimension_id = 'WhyAttend' AND x.tag_text IS NOT NULL), lambda x: x.tag_text))) > 0
            THEN array_to_string(list_sort(list_distinct(list_transform(list_filter(tags, lambda x: x.dimension_id = 'WhyAttend' AND x.tag_text IS NOT NULL), lambda x: x.tag_text))), '; ') END AS why_attend
FROM cur
