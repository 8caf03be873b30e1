-- with: topic_readings, split_lines
WITH deleted AS (
    SELECT msg_key AS num_pce, make_timestamp(epoch_us(received_at)) AS deleted_at
    FROM reading_messages WHERE msg_key <> ''
    QUALIFY payload IS NULL
        AND row_number() OVER (PARTITION BY msg_key ORDER BY received_at DESC, msg_id DESC) = 1
), owned AS (
    SELECT 'reading_messages' AS table_name,
           if(msg_key IN (SELECT num_pce FROM deleted), msg_key, r.num_pce) AS meter
    FROM topic_readings r JOIN reading_messages USING (msg_id)
    UNION ALL SELECT 'export_lines', if(line_no = 1, NULL, fields[1])
    FROM export_lines LEFT JOIN split_lines USING (file_name, line_no)
    UNION ALL SELECT 'meter_periods', num_pce FROM meter_periods
    UNION ALL SELECT 'conso', num_pce FROM conso
    UNION ALL SELECT 'conso_json', num_pce FROM conso_json
    UNION ALL SELECT 'volume_total', pce FROM volume_total
), remaining AS (
    SELECT table_name, count(*) FILTER (num_pce IS NULL) AS remaining_rows
    FROM owned LEFT JOIN deleted ON meter = num_pce GROUP BY ALL
)
SELECT num_pce, r.table_name, deleted_at,
       (SELECT count(*) FROM owned o WHERE o.table_name = r.table_name AND meter = num_pce)
           AS removed_rows,
       remaining_rows
FROM deleted, remaining r
