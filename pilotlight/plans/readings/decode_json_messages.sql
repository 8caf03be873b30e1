-- with: topic_readings
SELECT msg_id, num_pce, arf_type_releve, date_debut_consommation, date_fin_consommation,
       volume_brut, volume_converti, energie
FROM topic_readings
