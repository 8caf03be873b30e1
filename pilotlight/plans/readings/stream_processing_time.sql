-- with: volume_totals_wall_clock
SELECT * FROM volume_totals_wall_clock
