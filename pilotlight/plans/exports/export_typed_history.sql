-- with: bound_lines
SELECT file_name, strftime(date_debut_consommation - INTERVAL 6 HOUR, '%Y-%m') AS gas_month,
       num_pce, arf_type_releve, date_debut_consommation, date_fin_consommation,
       raw_decimal AS volume_brut, converted_decimal AS volume_converti, energy_decimal AS energie
FROM bound_lines
WHERE binding = 'header'
