-- Visitors first seen in a week (from Sunday) and how many of them visit in each later week.
WITH v AS (
  SELECT DISTINCT visitor_key, CAST(session_start_date - CAST(dayofweek(session_start_date) AS int) AS date) AS week
  FROM clickstream_session
  WHERE session_bot_flag IS DISTINCT FROM 1 AND visitor_key IS NOT NULL AND session_start_date IS NOT NULL
),
f AS (SELECT visitor_key, min(week) AS cohort_week FROM v GROUP BY 1),
c AS (SELECT cohort_week, count(*) AS cohort_visitors FROM f GROUP BY 1),
g AS (
  SELECT c.*, CAST(n AS int) AS weeks_since
  FROM c, range(0, 60) r(n)
  WHERE cohort_week + CAST(7 * n AS int) <= (SELECT max(week) FROM v)
)
SELECT g.cohort_week, weeks_since, cohort_visitors, count(v.visitor_key) AS active_visitors,
       count(v.visitor_key) / cohort_visitors AS retention
FROM g JOIN f ON f.cohort_week = g.cohort_week
LEFT JOIN v ON v.visitor_key = f.visitor_key AND v.week = g.cohort_week + 7 * weeks_since
GROUP BY 1, 2, 3
