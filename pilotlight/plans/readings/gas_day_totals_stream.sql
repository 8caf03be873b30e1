-- with: topic_readings
SELECT num_pce, gas_day, count(*) AS period_count,
       sum(volume_brut) AS total_volume, sum(energie) AS total_energy
FROM (
    SELECT * FROM topic_readings
    WHERE num_pce IS NOT NULL AND gas_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY num_pce, date_debut_consommation ORDER BY received_at DESC, msg_id DESC) = 1
)
GROUP BY ALL
