-- with: format_critical_lines
SELECT NULL::VARCHAR AS msg_key, payload FROM format_critical_lines
