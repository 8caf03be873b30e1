-- with: topic_readings
SELECT msg_id,
       CASE WHEN coalesce(text, '') = '' THEN 'empty'
            WHEN NOT is_object THEN 'broken'
            WHEN coalesce(num_pce, '') = '' OR date_debut_consommation IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status,
       num_pce, arf_type_releve, date_debut_consommation, date_fin_consommation,
       volume_brut, volume_converti, energie
FROM topic_readings
