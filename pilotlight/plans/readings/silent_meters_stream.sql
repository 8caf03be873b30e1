WITH signs AS (
    SELECT DISTINCT msg_key, make_timestamp(epoch_us(received_at)) AS seen FROM reading_messages
)
SELECT msg_key, seen AS silent_since,
       lead(seen) OVER (PARTITION BY msg_key ORDER BY seen) AS resumed_at
FROM signs
WHERE msg_key <> ''
QUALIFY coalesce(resumed_at, (SELECT max(seen) FROM signs)) > seen + INTERVAL 30 HOUR
