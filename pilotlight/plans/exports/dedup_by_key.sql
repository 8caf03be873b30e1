-- with: csv_scan_declared
SELECT * FROM csv_scan_declared
QUALIFY row_number() OVER (
    PARTITION BY num_pce
    ORDER BY date_fin_consommation DESC NULLS LAST, date_debut_consommation DESC NULLS LAST,
             volume_brut DESC NULLS LAST, volume_converti DESC NULLS LAST,
             energie DESC NULLS LAST, arf_type_releve DESC NULLS LAST) = 1
