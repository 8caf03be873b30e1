-- with: split_alerts
SELECT msg_id, received_at, alert_time, upper(trim(level, ' ')) AS level, trim(code, ' ') AS code,
       trim(message, ' ') AS message, time_bucket(INTERVAL 10 SECOND, alert_time) AS window_start
FROM split_alerts
WHERE alert_time IS NOT NULL AND trim(code, ' ') <> ''
