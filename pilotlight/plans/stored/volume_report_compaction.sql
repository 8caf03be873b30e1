WITH totals AS (
    SELECT * REPLACE (if(isfinite(total_volume), total_volume, NULL) AS total_volume)
    FROM volume_total
), marked AS (
    SELECT *, first_value(total_volume) OVER (
        PARTITION BY interval_timestamp, pce ORDER BY id DESC) AS kept
    FROM totals
)
SELECT max(id) AS id, interval_timestamp, pce, kept AS total_volume, count(*) - 1 AS removed_rows,
       count(*) FILTER (marked.total_volume IS DISTINCT FROM kept) AS stale_rows
FROM marked
GROUP BY interval_timestamp, pce, kept
