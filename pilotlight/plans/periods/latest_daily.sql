-- with: finite_periods
SELECT num_pce, journee_gaziere AS gas_day, row_id, volume_brut AS volume, energie,
       arf_qualite_releve
FROM finite_periods
WHERE nb_jours_gaziers = 1 AND num_pce IS NOT NULL AND journee_gaziere IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY num_pce, journee_gaziere
    ORDER BY date_derniere_modif_mesure DESC NULLS LAST, row_id DESC) = 1
