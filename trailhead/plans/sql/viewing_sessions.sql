-- Distinct sessions that viewed each product per day.
SELECT product, session_pageview_date_key, count(DISTINCT session_key) AS sessions_pdp
FROM session_pageview
WHERE session_pageview_date_key BETWEEN 20250105 AND 20250329 AND product IS NOT NULL
GROUP BY 1, 2
