SELECT * REPLACE (try_cast(num_pce AS BIGINT) AS num_pce)
FROM conso_json
WHERE regexp_full_match(num_pce, ' *[+-]?\d+ *') AND try_cast(num_pce AS BIGINT) >= 0
