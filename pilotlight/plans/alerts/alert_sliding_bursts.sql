-- with: usable_alerts
SELECT DISTINCT code, alert_time,
       count(*) OVER (PARTITION BY code ORDER BY epoch_us(alert_time)
                      RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW) AS trailing_count,
       count(*) OVER (PARTITION BY code, window_start) <= 2 AS missed_by_window
FROM usable_alerts
QUALIFY trailing_count > 2
