-- with: split_alerts
SELECT msg_id, alert_time,
       time_bucket(INTERVAL 10 SECOND, alert_time) + INTERVAL 10 SECOND AS window_end,
       max(alert_time) OVER (ORDER BY received_at, msg_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
FROM split_alerts
WHERE alert_time IS NOT NULL
QUALIFY newest_before >= window_end + INTERVAL 10 SECOND
