-- with: latest_daily
SELECT *, volume::VARCHAR::DECIMAL(30, 2) AS rounded FROM latest_daily WHERE volume >= 0
