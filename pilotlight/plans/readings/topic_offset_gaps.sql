SELECT topic, topic_partition,
       lag(topic_offset) OVER (
           PARTITION BY topic, topic_partition ORDER BY topic_offset, received_at) + 1
           AS first_missing,
       topic_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
       make_timestamp(epoch_us(received_at)) AS resumed_at
FROM (
    SELECT 'readings' AS topic, * FROM reading_messages
    UNION ALL BY NAME
    SELECT 'alerts' AS topic, * FROM alert_messages
)
QUALIFY missing_count > 0
