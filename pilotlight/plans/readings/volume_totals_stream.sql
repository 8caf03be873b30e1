-- with: tumbling_sum
SELECT concat(window_start, ' - ', window_end) AS interval_timestamp, num_pce AS pce, total_volume
FROM tumbling_sum
