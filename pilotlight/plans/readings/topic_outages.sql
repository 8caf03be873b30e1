-- with: topic_readings
WITH records AS (
    SELECT r.*, topic_partition FROM topic_readings r JOIN reading_messages USING (msg_id)
), pauses AS (
    SELECT topic_partition, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY topic_partition ORDER BY received_at) AS resumed_at,
           coalesce(resumed_at, max(received_at) OVER ()) AS silent_until
    FROM records
    QUALIFY silent_until > silent_since + INTERVAL 5 MINUTE
), hourly AS (
    SELECT DISTINCT num_pce, topic_partition, date_debut_consommation AS hour_start FROM records
    WHERE num_pce <> '' AND hour_start = date_trunc('hour', hour_start)
      AND date_fin_consommation = hour_start + INTERVAL 1 HOUR
), missed AS (
    SELECT num_pce, unnest(range(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly GROUP BY num_pce
    EXCEPT SELECT num_pce, hour_start FROM hourly
), placed AS (
    SELECT * FROM missed JOIN (SELECT DISTINCT num_pce, topic_partition FROM hourly) USING (num_pce)
)
SELECT p.topic_partition, silent_since, resumed_at, num_pce, count(hour_start) AS missing_hours
FROM pauses p LEFT JOIN placed m ON p.topic_partition = m.topic_partition
 AND hour_start < silent_until AND hour_start + INTERVAL 1 HOUR > silent_since
GROUP BY ALL
