-- with: daily_readings
SELECT gas_day,
       row_number() OVER (PARTITION BY gas_day ORDER BY volume DESC, num_pce)::INT AS place,
       num_pce, volume, volume / nullif(sum(volume) OVER (PARTITION BY gas_day), 0) AS day_share
FROM daily_readings
QUALIFY place <= 10
