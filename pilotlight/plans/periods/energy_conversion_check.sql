-- with: finite_periods
SELECT row_id, 'factor' AS check_name, num_pce, coef_conversion AS found,
       coef_pta * valeur_pcs AS expected
FROM finite_periods WHERE abs(found - expected) > 0.0001
UNION ALL
SELECT row_id, 'energy', num_pce, energie, volume_brut * coef_conversion AS expected
FROM finite_periods WHERE abs(energie - expected) > 0.01
