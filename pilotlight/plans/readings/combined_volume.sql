-- with: topic_readings
SELECT msg_id, num_pce, date_debut_consommation, volume_brut + volume_converti AS volume
FROM topic_readings
