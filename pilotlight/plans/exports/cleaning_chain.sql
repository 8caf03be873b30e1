-- with: csv_scan_declared
WITH ids AS (
    SELECT num_pce AS raw, count(*) AS readings,
           CASE WHEN regexp_full_match(num_pce, ' *[+-]?\d+ *') AND try_cast(num_pce AS BIGINT) >= 0
                THEN try_cast(num_pce AS BIGINT)::VARCHAR END AS plain
    FROM csv_scan_declared
    GROUP BY num_pce
), numbered AS (
    SELECT plain, sum(readings)::BIGINT AS readings, count(*) AS spellings
    FROM ids WHERE plain IS NOT NULL GROUP BY plain
)
SELECT 'none' AS chain, raw AS num_pce, readings AS reading_count FROM ids
UNION ALL SELECT 'dedup', raw, 1 FROM ids
UNION ALL SELECT 'ids', plain, readings FROM numbered
UNION ALL SELECT 'ids,dedup', plain, 1 FROM numbered
UNION ALL SELECT 'dedup,ids', plain, spellings FROM numbered
