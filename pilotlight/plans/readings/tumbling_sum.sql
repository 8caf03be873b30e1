-- with: topic_readings
SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
       window_start + INTERVAL 5 SECOND AS window_end,
       num_pce, count(*) AS record_count, sum(volume_brut + volume_converti) AS total_volume
FROM topic_readings
GROUP BY window_start, num_pce
