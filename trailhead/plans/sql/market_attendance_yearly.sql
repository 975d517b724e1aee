-- Held course sessions and seated paid registrations per market label and start year.
WITH attendance AS (
  SELECT r.coursesessionid, count(DISTINCT r.registrationid) AS registration_count
  FROM registration r JOIN course_session c ON r.coursesessionid = c.sku
  WHERE year(c.start_datetime) >= 2019 AND c.session_status_id <> 4
    AND r.seatstatusid = 1 AND r.transaction_statusid = 1
  GROUP BY 1
)
SELECT coalesce(c.market_name, c.sponsor_store_name) AS market_store_combo,
       CAST(year(c.start_datetime) AS INTEGER) AS year, count(*) AS sessions,
       CAST(coalesce(sum(t.registration_count), 0) AS BIGINT) AS registrations
FROM course_session c LEFT JOIN attendance t ON c.sku = t.coursesessionid
WHERE c.session_status_id <> 4 AND year(c.start_datetime) >= 2019
GROUP BY 1, 2
