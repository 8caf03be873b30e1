-- with: bound_lines
SELECT num_pce, arf_type_releve, date_debut_consommation, date_fin_consommation,
       volume_brut, volume_converti, energie
FROM bound_lines
WHERE binding = 'position'
