-- with: daily_readings
SELECT a.num_pce, a.gas_day, a.volume,
       (count(*) FILTER (a.gas_day - b.gas_day < 7))::INT AS week_readings,
       avg(b.volume) FILTER (a.gas_day - b.gas_day < 7) AS week_mean,
       avg(b.volume) FILTER (a.gas_day - b.gas_day >= 7) AS previous_week_mean
FROM daily_readings a JOIN daily_readings b
  ON a.num_pce = b.num_pce AND a.gas_day - b.gas_day BETWEEN 0 AND 13
GROUP BY ALL
