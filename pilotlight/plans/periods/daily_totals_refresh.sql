-- with: latest_daily
WITH versions AS (
    SELECT *, journee_gaziere AS gas_day, coalesce(eca_date_creation < '2024-03-15', false) AS early
    FROM finite_periods
    WHERE nb_jours_gaziers = 1 AND num_pce IS NOT NULL AND journee_gaziere IS NOT NULL
), previous AS (
    SELECT gas_day, count(*) AS previous_meter_count, sum(energie) AS previous_energy
    FROM (
        SELECT * FROM versions WHERE early
        QUALIFY row_number() OVER (
            PARTITION BY num_pce, gas_day
            ORDER BY date_derniere_modif_mesure DESC NULLS LAST, row_id DESC) = 1
    )
    GROUP BY gas_day
), final AS (
    SELECT gas_day, count(*) AS meter_count, sum(energie) AS total_energy
    FROM latest_daily GROUP BY gas_day
)
SELECT *, gas_day IN (SELECT gas_day FROM versions WHERE NOT early) AS refreshed
FROM final LEFT JOIN previous USING (gas_day)
