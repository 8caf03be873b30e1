-- with: split_lines
WITH headers AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS column_name
    FROM split_lines
    WHERE line_no = 1
), cells AS (
    SELECT h.*, d.line_no, trim(nullif(d.fields[column_no], ''), ' ') AS value
    FROM headers h LEFT JOIN split_lines d ON h.file_name = d.file_name AND d.line_no <> 1
)
SELECT file_name, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'number'
            ELSE 'text' END AS inferred_type,
       count(value) AS value_count, count(line_no) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, '0\d+')) AS leading_zero_count
FROM cells
GROUP BY file_name, column_no, column_name
