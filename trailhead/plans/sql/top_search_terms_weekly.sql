-- The ten normalised terms with most distinct sessions in each fiscal week.
WITH s AS (
  SELECT c.fiscal_year, c.fiscal_week,
         lower(regexp_replace(s.navigation_search_term, '^\s+|\s+$', '', 'g')) AS search_term,
         count(DISTINCT s.session_key) AS sessions
  FROM session_search s JOIN fiscal_calendar c ON s.session_search_date_key = c.date_key
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY fiscal_year, fiscal_week ORDER BY sessions DESC, search_term) AS rank
  FROM s
)
SELECT fiscal_year, fiscal_week, CAST(rank AS INTEGER) AS rank, search_term, sessions FROM r WHERE rank <= 10
