-- with: decode_alert_lines
SELECT * FROM decode_alert_lines WHERE upper(trim(level, ' ')) = 'CRITICAL'
