-- with: usable_alerts
WITH bursts AS (
    SELECT code, window_start, count(*) AS alerts, count(*) FILTER (level = 'CRITICAL') AS critical,
           epoch(window_start) - 10 * row_number() OVER (PARTITION BY code ORDER BY window_start)
               AS episode
    FROM usable_alerts
    GROUP BY code, window_start
    HAVING count(*) > 2
)
SELECT code, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 10 SECOND AS episode_end, sum(alerts)::BIGINT AS alert_count,
       sum(critical)::BIGINT AS critical_count, max(alerts) AS peak_count
FROM bursts
GROUP BY code, episode
