-- The alerts with quotes deleted and split on every comma, padding kept.
WITH pieces AS (
    SELECT *, string_split(replace(decode(payload), '"', ''), ',') AS p, trim(p[1], ' ') AS clock
    FROM alert_messages
)
SELECT msg_id, make_timestamp(epoch_us(received_at)) AS received_at,
       CASE WHEN regexp_full_match(
                clock, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
            THEN make_timestamp(epoch_us(try_cast(
                if(regexp_matches(clock[20:], '[Z+-]'), clock, clock || 'Z') AS TIMESTAMPTZ)))
       END AS alert_time,
       p[2] AS level, p[3] AS code, p[4] AS message
FROM pieces
