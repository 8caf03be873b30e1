-- with: bound_lines
SELECT num_pce, type_text AS arf_type_releve, date_debut_consommation, date_fin_consommation,
       raw_decimal AS volume_brut, converted_decimal AS volume_converti, energy_decimal AS energie
FROM bound_lines
WHERE binding = 'header' AND length(num_pce) <= 45
QUALIFY row_number() OVER (
    PARTITION BY num_pce
    ORDER BY date_fin_consommation DESC NULLS LAST, date_debut_consommation DESC NULLS LAST,
             raw_decimal DESC NULLS LAST, converted_decimal DESC NULLS LAST,
             energy_decimal DESC NULLS LAST, type_text DESC NULLS LAST) = 1
