SELECT msg_id, concat(start, ' - ', start + INTERVAL 5 SECOND) AS interval_timestamp
FROM (
    SELECT msg_id, time_bucket(INTERVAL 5 SECOND, make_timestamp(epoch_us(received_at))) AS start
    FROM reading_messages
)
