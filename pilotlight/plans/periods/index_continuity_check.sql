-- with: current_periods
WITH periods AS (
    SELECT *, ard_index_brut_valeur_index AS opening, arf_index_brut_valeur_index AS closing
    FROM current_periods
    WHERE date_fin_consommation > date_debut_consommation
), checks AS (
    SELECT row_id, 'volume' AS check_name, num_pce, volume_brut AS found,
           closing - opening + if(flag_retour_zero, 100000, 0) AS expected
    FROM periods
    UNION ALL
    SELECT p.row_id, 'opening', p.num_pce, p.opening, before.closing
    FROM periods p JOIN periods before
      ON p.num_pce = before.num_pce AND p.date_debut_consommation = before.date_fin_consommation
    QUALIFY row_number() OVER (
        PARTITION BY p.row_id ORDER BY before.date_debut_consommation DESC) = 1
)
SELECT * REPLACE (round(expected, 2) AS expected) FROM checks WHERE abs(found - expected) > 0.005
