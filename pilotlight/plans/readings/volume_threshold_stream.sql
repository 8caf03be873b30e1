-- with: topic_readings
WITH counted AS (
    SELECT * FROM topic_readings
    WHERE num_pce IS NOT NULL AND gas_day IS NOT NULL AND volume_brut IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY num_pce, date_debut_consommation ORDER BY received_at, msg_id) = 1
), sums AS (
    SELECT *, sum(volume_brut::VARCHAR::DECIMAL(30, 2)) OVER (
        PARTITION BY num_pce, gas_day ORDER BY received_at, msg_id) AS running
    FROM counted
)
SELECT num_pce, gas_day, msg_id, received_at, running::DOUBLE AS running_volume
FROM sums
WHERE running > 500
QUALIFY row_number() OVER (PARTITION BY num_pce, gas_day ORDER BY received_at, msg_id) = 1
