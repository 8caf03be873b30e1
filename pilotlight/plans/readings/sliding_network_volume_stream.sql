-- with: topic_readings
SELECT date_trunc('hour', date_debut_consommation) - to_hours(back) AS window_start,
       window_start + INTERVAL 6 HOUR AS window_end,
       count(*) AS reading_count, sum(volume_brut + volume_converti) AS total_volume
FROM (SELECT *, unnest(range(6)) AS back FROM topic_readings)
WHERE date_debut_consommation IS NOT NULL
GROUP BY window_start
