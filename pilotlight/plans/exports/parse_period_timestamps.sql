-- with: bound_lines
SELECT file_name, line_no, date_debut_consommation, date_fin_consommation
FROM bound_lines
WHERE binding = 'position'
