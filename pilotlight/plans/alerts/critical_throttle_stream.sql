-- with: usable_alerts
WITH RECURSIVE critical AS MATERIALIZED (
    SELECT msg_id, code, received_at,
           row_number() OVER (PARTITION BY code ORDER BY received_at, msg_id) AS place
    FROM usable_alerts
    WHERE level = 'CRITICAL'
    QUALIFY row_number() OVER (PARTITION BY code, received_at ORDER BY msg_id) = 1
), successors AS MATERIALIZED (
    SELECT a.code, a.place, b.place AS next_place
    FROM critical a ASOF JOIN critical b
      ON a.code = b.code AND a.received_at + INTERVAL 5 MINUTE <= b.received_at
), notified AS (
    SELECT code, place, 0::BIGINT AS suppressed_before FROM critical WHERE place = 1
    UNION ALL
    SELECT code, next_place, next_place - place - 1
    FROM notified JOIN successors USING (code, place)
)
SELECT msg_id, code, received_at, suppressed_before FROM notified JOIN critical USING (code, place)
