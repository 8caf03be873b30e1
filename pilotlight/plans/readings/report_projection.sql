-- with: topic_readings
SELECT concat(day::TIMESTAMP, ' - ', (day + 1)::TIMESTAMP) AS interval_timestamp, num_pce AS pce,
       sum(volume_brut + volume_converti) AS total_volume
FROM (SELECT *, date_debut_consommation::DATE AS day FROM topic_readings)
WHERE day IS NOT NULL
GROUP BY ALL
