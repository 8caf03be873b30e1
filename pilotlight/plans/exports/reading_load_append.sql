-- with: reading_load, loaded_readings
SELECT *, if(num_pce IN (SELECT num_pce FROM reading_load), 'conflict', 'untouched') AS outcome
FROM loaded_readings
UNION ALL
SELECT *, 'inserted' FROM reading_load ANTI JOIN loaded_readings USING (num_pce)
