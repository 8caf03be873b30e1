-- with: csv_scan_declared
SELECT num_pce, count(*) FILTER (source = 1) AS export_count,
       count(*) FILTER (source = 2) AS topic_count, count(*) FILTER (source = 3) AS archive_count,
       bool_or(source = 4) AS is_loaded, count(DISTINCT source)::INT AS source_count
FROM (
    SELECT num_pce, 1 AS source FROM csv_scan_declared
    UNION ALL SELECT msg_key, 2 FROM reading_messages
    UNION ALL SELECT num_pce, 3 FROM conso_json
    UNION ALL SELECT num_pce, 4 FROM conso
)
WHERE num_pce <> ''
GROUP BY ALL
