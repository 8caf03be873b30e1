-- with: usable_alerts
SELECT date_trunc('hour', alert_time) AS hour_start, code,
       count(*) FILTER (level = 'CRITICAL') AS critical_count,
       count(*) FILTER (level = 'HIGH') AS high_count,
       count(*) FILTER (level = 'ELEVATED') AS elevated_count,
       count(*) - critical_count - high_count - elevated_count AS other_count,
       count(*) AS alert_count
FROM usable_alerts
GROUP BY hour_start, code
