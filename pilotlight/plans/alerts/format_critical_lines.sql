-- with: filter_severity
SELECT concat_ws(',', coalesce(epoch_us(alert_time)::VARCHAR, 'null'), coalesce(code, 'null'),
                 coalesce(message, 'null')) AS payload
FROM filter_severity
