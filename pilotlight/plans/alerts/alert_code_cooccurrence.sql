-- with: usable_alerts
WITH bursts AS (
    SELECT DISTINCT code, date_trunc('minute', window_start) AS minute
    FROM usable_alerts
    GROUP BY code, window_start
    HAVING count(*) > 2
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS minutes FROM bursts
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS shared_minutes,
       a.minutes AS minutes_a, b.minutes AS minutes_b,
       count(*) / (a.minutes + b.minutes - count(*)) AS overlap
FROM counted a JOIN counted b ON a.minute = b.minute AND a.code < b.code
GROUP BY a.code, b.code, a.minutes, b.minutes
