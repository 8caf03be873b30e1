-- with: daily_readings
WITH days AS (
    SELECT num_pce, unnest(generate_series(min(gas_day), max(gas_day), INTERVAL 1 DAY))::DATE AS day
    FROM daily_readings
    GROUP BY num_pce
)
SELECT days.num_pce, day AS gas_day,
       if(a.gas_day = day, a.volume,
          a.volume + (b.volume - a.volume) * (day - a.gas_day) / (b.gas_day - a.gas_day)) AS volume,
       a.gas_day <> day AS is_filled
FROM days
ASOF JOIN daily_readings a ON days.num_pce = a.num_pce AND day >= a.gas_day
ASOF JOIN daily_readings b ON days.num_pce = b.num_pce AND day <= b.gas_day
