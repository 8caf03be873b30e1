-- with: split_alerts
SELECT time_bucket(INTERVAL 10 SECOND, alert_time) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end, code, count(*) AS alert_count
FROM split_alerts
WHERE alert_time IS NOT NULL
GROUP BY window_start, code
