-- with: topic_readings, loaded_readings
SELECT num_pce, date_debut_consommation, date_fin_consommation,
       volume_brut, volume_converti, energie, msg_id
FROM (
    SELECT * FROM topic_readings
    WHERE date_fin_consommation IS NOT NULL AND length(num_pce) BETWEEN 1 AND 45
    UNION ALL BY NAME
    SELECT * FROM loaded_readings
)
QUALIFY row_number() OVER (
    PARTITION BY num_pce
    ORDER BY date_fin_consommation DESC NULLS LAST, received_at DESC NULLS LAST, msg_id DESC) = 1
