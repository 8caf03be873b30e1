-- with: topic_readings
SELECT num_pce, count(*) AS record_count, min(received_at) AS first_received,
       max(received_at) AS last_received, sum(volume_brut) AS total_volume
FROM topic_readings ANTI JOIN conso USING (num_pce)
WHERE num_pce <> ''
GROUP BY ALL
