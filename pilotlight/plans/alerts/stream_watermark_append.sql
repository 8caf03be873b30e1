-- with: tumbling_count
SELECT window_start, code, alert_count
FROM tumbling_count
WHERE window_end + INTERVAL 10 SECOND <= (SELECT max(alert_time) FROM split_alerts)
