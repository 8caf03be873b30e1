-- with: usable_alerts
WITH warnings AS (
    SELECT code, alert_time, max(msg_id) AS msg_id, arg_max(level, msg_id) AS level
    FROM usable_alerts
    WHERE level IN ('HIGH', 'ELEVATED')
    GROUP BY code, alert_time
), paired AS (
    SELECT c.msg_id, c.code, c.alert_time, w.msg_id AS warning_id, w.level,
           (epoch_us(c.alert_time) - epoch_us(w.alert_time)) / 1e6 AS lead
    FROM (FROM usable_alerts WHERE level = 'CRITICAL') c
    ASOF LEFT JOIN warnings w ON c.code = w.code AND c.alert_time > w.alert_time
)
SELECT msg_id, code, alert_time, if(lead <= 300, warning_id, NULL) AS warning_msg_id,
       if(lead <= 300, level, NULL) AS warning_level, if(lead <= 300, lead, NULL) AS lead_seconds
FROM paired
