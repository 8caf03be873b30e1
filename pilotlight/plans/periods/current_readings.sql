-- with: current_periods
SELECT num_pce, date_debut_consommation, date_fin_consommation, row_id, statut_conso,
       volume_brut, volume_converti, energie, version_count
FROM current_periods
