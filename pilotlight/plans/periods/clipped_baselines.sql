-- with: daily_readings
WITH RECURSIVE passes AS (
    SELECT num_pce, list(volume) AS kept, count(*) AS readings, 0 AS removals
    FROM daily_readings
    GROUP BY num_pce
    UNION ALL
    SELECT num_pce, [x FOR x IN kept IF abs(x - mean) <= 3.000000001 * deviation] AS remaining,
           readings, removals + 1
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    WHERE deviation > 0 AND len(remaining) < len(kept)
)
SELECT num_pce, len(kept) AS kept_count, readings - len(kept) AS removed_count,
       removals AS round_count, list_avg(kept) AS baseline, list_stddev_pop(kept) AS deviation
FROM passes
QUALIFY removals = max(removals) OVER (PARTITION BY num_pce)
