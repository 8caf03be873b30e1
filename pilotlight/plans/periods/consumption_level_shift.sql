-- with: daily_readings
WITH cuts AS (
    SELECT num_pce, gas_day, count(*) OVER earlier AS n1, count(*) OVER later AS n2,
           sum((100 * rounded)::HUGEINT) OVER earlier AS s1,
           sum((100 * rounded)::HUGEINT) OVER later AS s2
    FROM daily_readings
    WINDOW meter AS (PARTITION BY num_pce ORDER BY gas_day),
           earlier AS (meter ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (meter ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT num_pce, gas_day AS shift_day, s1 / n1 / 100 AS mean_before, s2 / n2 / 100 AS mean_after,
       n1 + n2 AS reading_count
FROM cuts
WHERE n1 >= 7 AND n2 >= 7 AND n1 + n2 >= 28
QUALIFY row_number() OVER (
    PARTITION BY num_pce
    ORDER BY 1000000000 * (s1 * s1 * n2 + s2 * s2 * n1) // (n1 * n2) DESC, gas_day) = 1
