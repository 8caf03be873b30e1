-- with: finite_periods
WITH shifted AS (
    SELECT *, date_debut_consommation - INTERVAL 6 HOUR AS starts,
           date_fin_consommation - INTERVAL 6 HOUR AS ends
    FROM finite_periods
    WHERE num_pce IS NOT NULL AND ends > starts
), shares AS (
    SELECT *, epoch_us(least(ends, month + INTERVAL 1 MONTH)) - epoch_us(greatest(starts, month))
                  AS micros,
           coalesce(energie * micros / (epoch_us(ends) - epoch_us(starts)), 0) AS energy,
           coalesce(eca_date_creation < month + INTERVAL '1 month 3 days 6 hours', false) AS in_time
    FROM (SELECT *, unnest(range(date_trunc('month', starts), ends, INTERVAL 1 MONTH)) AS month
          FROM shifted)
), ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY num_pce, starts, ends, month
               ORDER BY date_derniere_modif_mesure DESC NULLS LAST, row_id DESC) = 1 AS is_current,
           in_time AND row_number() OVER (
               PARTITION BY num_pce, starts, ends, month, in_time
               ORDER BY date_derniere_modif_mesure DESC NULLS LAST, row_id DESC) = 1 AS was_billed
    FROM shares
)
SELECT num_pce, month::DATE AS gas_month, sum(if(was_billed, energy, 0)) AS billed_energy,
       sum(if(is_current, energy, 0)) AS current_energy,
       count(*) FILTER (is_current AND NOT was_billed) AS late_periods,
       current_energy - billed_energy AS change
FROM ranked
GROUP BY num_pce, month
HAVING abs(change) > 0.0005
