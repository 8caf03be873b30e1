-- with: csv_scan_declared
SELECT (date_debut_consommation - INTERVAL 6 HOUR)::DATE AS gas_day, count(*) AS reading_count,
       count(*) - count(volume_brut) AS unmeasured_count, sum(volume_brut) AS total_volume
FROM csv_scan_declared
WHERE date_debut_consommation IS NOT NULL
GROUP BY ALL
