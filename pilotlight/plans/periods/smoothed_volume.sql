-- with: daily_readings
SELECT num_pce, gas_day, volume,
       list_reduce(list(volume) OVER (PARTITION BY num_pce ORDER BY gas_day),
                   lambda level, next: 0.3 * next + 0.7 * level) AS smoothed
FROM daily_readings
