-- with: current_periods
WITH periods AS (
    SELECT row_id, num_pce, date_debut_consommation AS starts, date_fin_consommation AS ends,
           max(ends) OVER (PARTITION BY num_pce ORDER BY starts, ends
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM current_periods
    WHERE ends > starts
)
SELECT row_id, num_pce, 'gap' AS finding, covered AS span_start, starts AS span_end
FROM periods WHERE starts > covered
UNION ALL
SELECT row_id, num_pce, 'overlap', starts, least(covered, ends) FROM periods WHERE starts < covered
