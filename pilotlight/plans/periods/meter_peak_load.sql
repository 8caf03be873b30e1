-- with: daily_readings
WITH peak AS (
    SELECT gas_day AS network_peak_day FROM daily_readings
    GROUP BY gas_day ORDER BY sum(rounded) DESC, gas_day LIMIT 1
)
SELECT num_pce, first(gas_day ORDER BY rounded DESC, gas_day) AS peak_day,
       max(rounded)::DOUBLE AS peak_volume, avg(rounded) / nullif(peak_volume, 0) AS load_factor,
       network_peak_day,
       (max(rounded) FILTER (gas_day = network_peak_day))::DOUBLE AS network_peak_volume
FROM daily_readings, peak
GROUP BY num_pce, network_peak_day
