-- with: bound_lines
SELECT num_pce, date_debut_consommation, date_fin_consommation, count(*) AS line_count,
       count(DISTINCT (volume_brut, volume_converti, energie)) AS variant_count,
       count(DISTINCT file_name) AS file_count,
       min(energie) AS min_energy, max(energie) AS max_energy
FROM bound_lines
WHERE binding = 'header' AND num_pce IS NOT NULL
  AND date_debut_consommation IS NOT NULL AND date_fin_consommation IS NOT NULL
GROUP BY ALL
HAVING variant_count > 1
