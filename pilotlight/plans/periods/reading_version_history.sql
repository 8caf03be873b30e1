-- with: finite_periods
WITH versions AS (
    SELECT *, (num_pce, date_debut_consommation, date_fin_consommation) AS period,
           date_derniere_modif_mesure AS valid_from, [volume_brut, energie, statut_conso] AS held
    FROM finite_periods
    WHERE num_pce IS NOT NULL AND date_derniere_modif_mesure IS NOT NULL
      AND date_debut_consommation IS NOT NULL AND date_fin_consommation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY period, valid_from ORDER BY row_id DESC) = 1
), changes AS (
    SELECT * FROM versions
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY period ORDER BY valid_from)
)
SELECT num_pce, date_debut_consommation, date_fin_consommation,
       row_number() OVER in_order::INT AS version_no, valid_from,
       lead(valid_from) OVER in_order AS valid_to, volume_brut, energie, statut_conso
FROM changes
WINDOW in_order AS (PARTITION BY period ORDER BY valid_from)
