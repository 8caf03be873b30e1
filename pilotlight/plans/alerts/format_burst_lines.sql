-- with: count_threshold
SELECT concat_ws(',', epoch_us(window_start), coalesce(code, 'null'), alert_count) AS payload
FROM count_threshold
