-- with: topic_readings
SELECT stage, received_at::DATE::TIMESTAMP AS window_start, num_pce AS pce,
       count(*) AS record_count, sum(volume_brut + volume_converti) AS total_volume
FROM (
    SELECT 'stopped' AS stage, * FROM topic_readings WHERE received_at < '2024-03-28 12:00:00'
    UNION ALL
    SELECT 'resumed', * FROM topic_readings
)
GROUP BY ALL
