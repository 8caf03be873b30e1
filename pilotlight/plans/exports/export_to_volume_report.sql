-- with: fill_null_strings
SELECT strftime(day, '%Y-%m-%d 00:00:00 - ') || strftime(day + 1, '%Y-%m-%d 00:00:00')
           AS interval_timestamp,
       num_pce AS pce, count(*) AS reading_count, sum(volume_brut + volume_converti) AS total_volume
FROM (SELECT *, date_debut_consommation::DATE AS day FROM fill_null_strings)
WHERE day IS NOT NULL
GROUP BY ALL
