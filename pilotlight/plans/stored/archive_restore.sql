-- with: json_readings
SELECT num_pce, arf_type_releve, date_debut_consommation, date_fin_consommation,
       volume_brut, volume_converti, energie, count(*) AS copies
FROM json_readings
WHERE origin = 'archive'
GROUP BY ALL
