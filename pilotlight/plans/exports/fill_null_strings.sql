-- with: csv_scan_declared
SELECT * REPLACE (coalesce(num_pce, '') AS num_pce) FROM csv_scan_declared
