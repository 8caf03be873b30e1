-- with: split_alerts
SELECT * EXCLUDE (received_at) FROM split_alerts WHERE received_at >= '2024-03-30'
