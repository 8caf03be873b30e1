-- with: topic_readings
WITH members AS (
    SELECT received_at::DATE AS received_day, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM topic_readings, json_each(if(is_object, text, '{}')) AS member
)
SELECT *, count(*) AS record_count,
       json_type = 'string'
           AND field_name IN ('num_pce', 'date_debut_consommation', 'date_fin_consommation')
       OR json_type = 'number'
           AND field_name IN ('arf_type_releve', 'volume_brut', 'volume_converti', 'energie')
           AS declared
FROM members
GROUP BY received_day, field_name, json_type
