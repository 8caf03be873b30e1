-- with: csv_scan_declared
SELECT * REPLACE (try_cast(num_pce AS BIGINT) AS num_pce)
FROM csv_scan_declared
WHERE regexp_full_match(num_pce, ' *[+-]?\d+ *') AND try_cast(num_pce AS BIGINT) >= 0
