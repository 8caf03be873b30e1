-- with: daily_readings
SELECT num_pce, total::DOUBLE AS total_volume, row_number() OVER in_order AS place,
       ((10 * place - 1) // count(*) OVER () + 1)::INT AS decile,
       sum(total) OVER in_order / nullif(sum(total) OVER (), 0) AS cumulative_share
FROM (SELECT num_pce, sum(rounded) AS total FROM daily_readings GROUP BY num_pce)
WINDOW in_order AS (ORDER BY total DESC, num_pce)
