-- Distinct page view rows that carry a session key and a visit page number.
SELECT DISTINCT * FROM session_pageview
WHERE session_key IS NOT NULL AND clickstream_visit_page_num IS NOT NULL
