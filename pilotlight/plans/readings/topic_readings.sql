-- with: json_readings
SELECT *, (date_debut_consommation - INTERVAL 6 HOUR)::DATE AS gas_day
FROM json_readings
WHERE origin = 'topic'
