-- Hits filed under a date key other than the day they happened, per filed key.
SELECT date_key, count(*) AS hits,
       CAST(sum(CASE WHEN date_key <> CAST(strftime(date_time, '%Y%m%d') AS INTEGER) THEN 1 ELSE 0 END) AS BIGINT) AS late_hits,
       sum(CASE WHEN date_key <> CAST(strftime(date_time, '%Y%m%d') AS INTEGER) THEN 1 ELSE 0 END) / count(*) AS late_share
FROM hit_data GROUP BY 1
