-- with: bound_lines
SELECT file_name, line_no,
       raw_decimal AS volume_brut, converted_decimal AS volume_converti, energy_decimal AS energie
FROM bound_lines
WHERE binding = 'position'
