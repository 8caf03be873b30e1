-- with: usable_alerts
WITH windows AS (
    SELECT code, window_seconds, count(*) AS alerts,
           count(*) FILTER (level = 'CRITICAL') AS critical
    FROM (SELECT *, unnest([5, 10, 30, 60]) AS window_seconds FROM usable_alerts)
    GROUP BY code, window_seconds, time_bucket(to_seconds(window_seconds), alert_time)
)
SELECT code, window_seconds, threshold, count(*) FILTER (alerts > threshold) AS burst_count,
       sum(if(alerts > threshold, alerts, 0))::BIGINT AS alerts_in_bursts,
       sum(if(alerts > threshold, critical, 0))::BIGINT AS critical_in_bursts
FROM (SELECT *, unnest([2, 5, 10, 20]) AS threshold FROM windows)
GROUP BY code, window_seconds, threshold
