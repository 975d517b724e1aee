-- Distinct visitors per view day and device (exact; the job's sketch must stay within 5%).
SELECT p.session_pageview_date_key, s.device_type, count(DISTINCT p.visitor_key) AS visitors
FROM session_pageview p
JOIN (SELECT DISTINCT session_key, device_type FROM clickstream_session) s USING (session_key)
GROUP BY 1, 2
