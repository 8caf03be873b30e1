-- with: bound_lines
SELECT file_name, line_no, line_text,
       CASE WHEN field_count IS DISTINCT FROM header_width THEN 'field_count'
            WHEN num_pce IS NULL OR length(num_pce) > 45 THEN 'meter_id'
            WHEN date_debut_consommation IS NULL OR date_fin_consommation IS NULL THEN 'date'
            WHEN date_fin_consommation <= date_debut_consommation THEN 'period'
            WHEN raw_text IS NOT NULL AND raw_decimal IS NULL
              OR converted_text IS NOT NULL AND converted_decimal IS NULL
              OR energy_text IS NOT NULL AND energy_decimal IS NULL
              OR least(volume_brut, volume_converti, energie) < 0 THEN 'measure'
       END AS reason
FROM bound_lines
WHERE binding = 'header' AND reason IS NOT NULL
