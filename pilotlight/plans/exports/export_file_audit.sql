-- with: bound_lines
WITH files AS (
    SELECT file_name,
           bool_or(line_no = 1 AND lower(line_text) = 'num_pce;arf_type_releve;'
               || 'date_debut_consommation;date_fin_consommation;'
               || 'volume_brut;volume_converti;energie') AS header_ok
    FROM export_lines
    GROUP BY ALL
)
SELECT file_name, header_ok, count(line_no) AS data_lines,
       count(line_no) - count(DISTINCT line_text) AS repeated_lines,
       count(DISTINCT num_pce) AS meter_count,
       count(line_no) - count(date_fin_consommation - date_debut_consommation) AS undated_lines,
       min(date_debut_consommation) AS first_start, max(date_fin_consommation) AS last_end
FROM files LEFT JOIN (FROM bound_lines WHERE binding = 'position') USING (file_name)
GROUP BY ALL
