-- with: reading_load, loaded_readings
WITH changes AS (
    SELECT new.*, if(old.num_pce IS NULL, 'inserted', 'updated') AS outcome
    FROM reading_load new LEFT JOIN loaded_readings old ON new.num_pce = old.num_pce
    WHERE old.date_fin_consommation IS NULL
       OR new.date_fin_consommation >= old.date_fin_consommation
)
SELECT *, 'kept' AS outcome FROM loaded_readings ANTI JOIN changes USING (num_pce)
UNION ALL
SELECT * FROM changes
