-- with: daily_readings
WITH zeros AS (
    SELECT *, gas_day - row_number() OVER (PARTITION BY num_pce ORDER BY gas_day)::INT AS run
    FROM daily_readings
    WHERE volume = 0
), runs AS (
    SELECT num_pce, min(gas_day) AS first_day, max(gas_day) AS last_day, count(*)::INT AS day_count
    FROM zeros
    GROUP BY num_pce, run
    HAVING day_count >= 3
)
SELECT *, (SELECT arg_max(volume, gas_day) FROM daily_readings d
           WHERE d.num_pce = runs.num_pce AND volume > 0 AND gas_day < first_day) AS volume_before
FROM runs
