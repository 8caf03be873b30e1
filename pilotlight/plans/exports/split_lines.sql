-- The lines that are not blank, split into fields without their quotes.
SELECT file_name, line_no, line_text,
       [regexp_replace(field, '^"(.*)"$', '\1')
        FOR field IN regexp_extract_all(';' || line_text, ';("[^"]*"|[^;]*)', 1)] AS fields
FROM export_lines
WHERE trim(line_text, ' ') <> ''
