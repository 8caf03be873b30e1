-- with: topic_readings
WITH numbered AS (
    SELECT topic_partition, topic_offset, volume_brut + volume_converti AS volume,
           (row_number() OVER (ORDER BY r.received_at, msg_id) - 1)
               // greatest(200, (count(*) OVER () + 19) // 20) + 1 AS batch_no
    FROM topic_readings r JOIN reading_messages USING (msg_id)
), entries AS (
    SELECT batch_no, topic_partition, count(*) AS record_count, min(topic_offset) AS first_offset,
           max(topic_offset) AS last_offset, sum(volume) AS total_volume
    FROM numbered GROUP BY ALL
)
SELECT *, (sum(record_count) OVER (PARTITION BY topic_partition ORDER BY batch_no DESC)
           - record_count)::BIGINT AS records_left
FROM entries
