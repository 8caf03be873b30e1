-- with: split_alerts
WITH pieces AS (
    SELECT msg_id,
           [nullif(trim(if(piece LIKE '"%"', replace(piece[2:-2], '""', '"'), piece), ' '), '')
            FOR piece IN regexp_extract_all(',' || decode(payload), ', *("(?:[^"]|"")*"|[^,]*)', 1)
           ] AS p
    FROM alert_messages
)
SELECT msg_id, alert_time, p[2] AS level, p[3] AS code, p[4] AS message
FROM pieces JOIN split_alerts USING (msg_id)
