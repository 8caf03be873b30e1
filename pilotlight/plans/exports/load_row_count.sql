-- with: bound_lines
SELECT count(DISTINCT num_pce) FILTER (length(num_pce) <= 45) AS meters, meters AS inserted,
       0::BIGINT AS updated, 0::BIGINT AS conflict, 0::BIGINT AS outdated,
       count(*) FILTER (num_pce IS NULL OR length(num_pce) > 45) AS rejected
FROM bound_lines
WHERE binding = 'header'
