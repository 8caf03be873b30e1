-- with: format_critical_lines, stream_watermark_append
SELECT 'critical' AS route, payload AS value FROM format_critical_lines
UNION ALL
SELECT 'highvolume', concat_ws(',', epoch_us(window_start), coalesce(code, 'null'), alert_count)
FROM stream_watermark_append
WHERE alert_count > 2
