-- with: finite_periods
SELECT *, count(*) OVER period AS version_count
FROM finite_periods
WHERE num_pce IS NOT NULL
  AND date_debut_consommation IS NOT NULL AND date_fin_consommation IS NOT NULL
WINDOW period AS (PARTITION BY num_pce, date_debut_consommation, date_fin_consommation)
QUALIFY row_number() OVER (
    period ORDER BY date_derniere_modif_mesure DESC NULLS LAST, row_id DESC) = 1
