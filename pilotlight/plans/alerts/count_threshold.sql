-- with: tumbling_count
SELECT * FROM tumbling_count WHERE alert_count > 2
