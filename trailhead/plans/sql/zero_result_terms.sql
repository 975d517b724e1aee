-- Normalised search terms that returned no results, with how often.
WITH s AS (
  SELECT lower(regexp_replace(navigation_search_term, '^\s+|\s+$', '', 'g')) AS search_term,
         session_key, clickstream_visit_page_num,
         max(CASE WHEN user_search_results_returned_count = 0 THEN 1 ELSE 0 END) AS zero
  FROM session_search GROUP BY 1, 2, 3
)
SELECT search_term, count(*) AS searches, CAST(sum(zero) AS BIGINT) AS zero_searches, sum(zero) / count(*) AS zero_share
FROM s GROUP BY 1 HAVING sum(zero) >= 1
