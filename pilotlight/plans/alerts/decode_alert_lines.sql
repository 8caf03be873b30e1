-- with: split_alerts
SELECT * EXCLUDE (received_at) FROM split_alerts
