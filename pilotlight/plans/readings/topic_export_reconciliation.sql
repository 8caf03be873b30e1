-- with: gas_day_totals_stream, latest_daily
SELECT num_pce, gas_day, total_volume AS topic_volume, volume AS export_volume,
       CASE WHEN volume IS NULL THEN 'topic_only'
            WHEN total_volume IS NULL THEN 'export_only'
            WHEN abs(total_volume - volume) <= 0.005 THEN 'match'
            ELSE 'mismatch' END AS status
FROM gas_day_totals_stream FULL JOIN latest_daily USING (num_pce, gas_day)
WHERE coalesce(total_volume, volume) IS NOT NULL
  AND gas_day IN (SELECT gas_day FROM gas_day_totals_stream)
