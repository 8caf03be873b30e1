-- with: split_lines
-- Every data line twice: bound by position and by header, as text, as numbers and as decimals.
WITH declared AS (
    SELECT ['num_pce', 'arf_type_releve', 'date_debut_consommation', 'date_fin_consommation',
            'volume_brut', 'volume_converti', 'energie'] AS names
), layouts AS (
    SELECT file_name, len(fields) AS header_width,
           [list_position([lower(field) FOR field IN fields], name) FOR name IN names] AS places
    FROM split_lines, declared
    WHERE line_no = 1
), bindings AS (
    SELECT 'position' AS binding, *, [1, 2, 3, 4, 5, 6, 7] AS places FROM split_lines
    UNION ALL BY NAME
    SELECT 'header' AS binding, * FROM split_lines LEFT JOIN layouts USING (file_name)
), texts AS (
    SELECT *, [nullif(fields[place], '') FOR place IN places] AS t FROM bindings WHERE line_no <> 1
), checked AS (
    SELECT *,
           [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 THEN trim(x, ' ') END FOR x IN t] AS digits,
           [CASE WHEN regexp_full_match(x, '\d\d/\d\d/\d{4} \d\d:\d\d')
                 THEN try_strptime(x, '%d/%m/%Y %H:%M') END FOR x IN t] AS times
    FROM texts
), numeric AS (
    SELECT *,
           [if(isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL) FOR x IN digits] AS n
    FROM checked
)
SELECT binding, file_name, line_no, line_text, len(fields) AS field_count, header_width,
       t[1] AS num_pce, n[2] AS arf_type_releve,
       times[3] AS date_debut_consommation, times[4] AS date_fin_consommation,
       n[5] AS volume_brut, n[6] AS volume_converti, n[7] AS energie,
       t[2] AS type_text, t[5] AS raw_text, t[6] AS converted_text, t[7] AS energy_text,
       try_cast(digits[5] AS DECIMAL(10, 2)) AS raw_decimal,
       try_cast(digits[6] AS DECIMAL(10, 2)) AS converted_decimal,
       try_cast(digits[7] AS DECIMAL(10, 2)) AS energy_decimal
FROM numeric
