-- with: daily_readings
SELECT a.num_pce, a.gas_day, a.rounded::DOUBLE AS volume,
       median((100 * b.rounded)::DOUBLE) / 100 AS usual_volume, count(*)::INT AS history_count
FROM daily_readings a JOIN daily_readings b
  ON a.num_pce = b.num_pce AND a.gas_day - b.gas_day BETWEEN 1 AND 28
GROUP BY a.num_pce, a.gas_day, a.rounded
HAVING history_count >= 14 AND usual_volume > 0
   AND (100 * a.rounded)::DOUBLE > 3 * median((100 * b.rounded)::DOUBLE)
