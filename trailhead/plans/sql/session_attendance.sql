-- Seated, paid registrations per course session held from 2019 on and not cancelled.
WITH attendance AS (
  SELECT r.coursesessionid, count(DISTINCT r.registrationid) AS registration_count
  FROM registration r JOIN course_session c ON r.coursesessionid = c.sku
  WHERE year(c.start_datetime) >= 2019 AND c.session_status_id <> 4
    AND r.seatstatusid = 1 AND r.transaction_statusid = 1
  GROUP BY 1
)
SELECT * FROM attendance
