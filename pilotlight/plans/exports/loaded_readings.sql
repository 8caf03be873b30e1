-- The table of one reading per meter, with times in UTC and only finite measures.
SELECT num_pce, arf_type_releve,
       make_timestamp(epoch_us(date_debut_consommation)) AS date_debut_consommation,
       make_timestamp(epoch_us(date_fin_consommation)) AS date_fin_consommation,
       if(isfinite(volume_brut), volume_brut, NULL) AS volume_brut,
       if(isfinite(volume_converti), volume_converti, NULL) AS volume_converti,
       if(isfinite(energie), energie, NULL) AS energie
FROM conso
