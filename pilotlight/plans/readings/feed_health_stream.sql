-- with: topic_readings, split_alerts
WITH readings AS (
    SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS records,
           count(*) FILTER (coalesce(num_pce, '') = '') AS flagged
    FROM topic_readings GROUP BY ALL
), alerts AS (
    SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS records,
           count(*) FILTER (upper(trim(level, ' ')) = 'CRITICAL') AS flagged
    FROM split_alerts GROUP BY ALL
)
SELECT minute_start,
       coalesce(r.records, 0) AS reading_count, coalesce(r.flagged, 0) AS unusable_count,
       coalesce(a.records, 0) AS alert_count, coalesce(a.flagged, 0) AS critical_count
FROM readings r FULL JOIN alerts a USING (minute_start)
