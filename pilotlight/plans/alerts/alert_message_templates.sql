-- with: usable_alerts
WITH counts AS (
    SELECT code,
           regexp_replace(regexp_replace(lower(message), '[0-9]+', '#', 'g'), ' +', ' ', 'g')
               AS template,
           count(*) AS alert_count, min(alert_time) AS first_seen, max(alert_time) AS last_seen
    FROM usable_alerts
    WHERE message <> ''
    GROUP BY ALL
)
SELECT code,
       row_number() OVER (PARTITION BY code ORDER BY alert_count DESC, template)::INT AS place,
       * EXCLUDE (code)
FROM counts
QUALIFY place <= 5
