-- with: current_periods
WITH shifted AS (
    SELECT num_pce, energie, date_debut_consommation - INTERVAL 6 HOUR AS starts,
           date_fin_consommation - INTERVAL 6 HOUR AS ends
    FROM current_periods
    WHERE energie IS NOT NULL AND ends > starts
), shares AS (
    SELECT *, epoch_us(least(ends, month + INTERVAL 1 MONTH)) - epoch_us(greatest(starts, month))
                  AS micros
    FROM (SELECT *, unnest(range(date_trunc('month', starts), ends, INTERVAL 1 MONTH)) AS month
          FROM shifted)
)
SELECT num_pce, month::DATE AS gas_month,
       sum(energie * micros / (epoch_us(ends) - epoch_us(starts))) AS energy,
       count(*) AS period_count, sum(micros) / 86400e6 AS covered_days
FROM shares
GROUP BY ALL
