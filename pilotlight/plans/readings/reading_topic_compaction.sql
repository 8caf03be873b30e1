SELECT topic_partition, msg_key, topic_offset, decode(payload) AS payload,
       count(*) OVER (PARTITION BY topic_partition, msg_key) - 1 AS replaced_records
FROM reading_messages
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_key ORDER BY topic_offset DESC) = 1
    AND payload IS NOT NULL
