-- with: daily_readings
SELECT grain, period, count(*) AS reading_count, count(DISTINCT num_pce) AS meter_count,
       sum(volume) AS total_volume, sum(energie) AS total_energy,
       count(*) FILTER (arf_qualite_releve = 32) / count(*) AS estimated_share
FROM (
    SELECT *, unnest(['day', 'month', 'all']) AS grain,
           unnest([gas_day::VARCHAR, strftime(gas_day, '%Y-%m'), 'all']) AS period
    FROM daily_readings
)
GROUP BY ALL
