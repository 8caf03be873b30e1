-- with: topic_readings
SELECT num_pce AS pce, count(*) AS record_count, sum(volume_brut + volume_converti) AS total_volume
FROM topic_readings
GROUP BY ALL
