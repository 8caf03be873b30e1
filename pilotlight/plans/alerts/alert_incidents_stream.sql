-- with: usable_alerts
WITH marked AS (
    SELECT *, alert_time > lag(alert_time) OVER (PARTITION BY code ORDER BY alert_time)
                           + INTERVAL 30 SECOND AS begins
    FROM usable_alerts
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY code ORDER BY alert_time) AS incident
    FROM marked
)
SELECT code, min(alert_time) AS first_alert, max(alert_time) AS last_alert,
       count(*) AS alert_count, count(*) FILTER (level = 'CRITICAL') AS critical_count
FROM numbered
GROUP BY code, incident
