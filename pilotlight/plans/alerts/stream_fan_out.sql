-- with: stream_watermark_append
SELECT 'critical' AS route,
       concat_ws(',', coalesce(alert_time::VARCHAR, 'null'), coalesce(code, 'null'),
                 coalesce(message, 'null')) AS value
FROM split_alerts
WHERE upper(trim(level, ' ')) IN ('CRITICAL', 'HIGH')
UNION ALL
SELECT 'highvolume', concat_ws(',', window_start, coalesce(code, 'null'), alert_count)
FROM stream_watermark_append
WHERE alert_count > 2
