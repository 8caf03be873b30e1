-- with: split_alerts
WITH alerts AS (
    SELECT *, if(received_at < '2024-03-28 12:00:00', 1, 2) AS run_no,
           time_bucket(INTERVAL 10 SECOND, alert_time) AS window_start
    FROM split_alerts
), closing AS (
    SELECT *, window_start + INTERVAL 20 SECOND AS closes_at,
           CASE WHEN closes_at <= (SELECT max(alert_time) FROM alerts WHERE run_no = 1) THEN 1
                WHEN closes_at <= (SELECT max(alert_time) FROM alerts) THEN 2 END AS closing_run
    FROM alerts
)
SELECT run_no, 'critical' AS route,
       concat_ws(',', coalesce(epoch_us(alert_time)::VARCHAR, 'null'), coalesce(code, 'null'),
                 coalesce(message, 'null')) AS value
FROM alerts
WHERE upper(trim(level, ' ')) = 'CRITICAL'
UNION ALL
SELECT closing_run, 'highvolume',
       concat_ws(',', epoch_us(window_start), coalesce(code, 'null'), count(*))
FROM closing
WHERE run_no <= closing_run
GROUP BY closing_run, window_start, code
HAVING count(*) > 2
