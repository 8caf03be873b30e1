-- with: topic_readings
WITH texts AS (
    SELECT *, ['arf_type_releve', 'date_debut_consommation', 'date_fin_consommation',
               'volume_brut', 'volume_converti', 'energie'] AS names,
           [json_extract(text, '$.' || name) FOR name IN names] AS members,
           [if(json_type(x) = 'VARCHAR', x ->> '$', NULL) FOR x IN members] AS s
    FROM (SELECT * REPLACE (if(is_object, text, '{}') AS text) FROM topic_readings)
), repairs AS (
    SELECT *,
           [if(regexp_full_match(x, ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *'),
               try_cast(replace(x, ',', '.') AS DOUBLE), NULL) FOR x IN s] AS n,
           [if(length(x) = 16, try_strptime(x, '%d/%m/%Y %H:%M'), NULL) FOR x IN s] AS t
    FROM texts
)
SELECT msg_id, num_pce, coalesce(arf_type_releve, n[1]) AS arf_type_releve,
       coalesce(date_debut_consommation, t[2]) AS date_debut_consommation,
       coalesce(date_fin_consommation, t[3]) AS date_fin_consommation,
       coalesce(volume_brut, n[4]) AS volume_brut,
       coalesce(volume_converti, n[5]) AS volume_converti, coalesce(energie, n[6]) AS energie,
       array_to_string([names[i] FOR i IN range(1, 7)
                        IF if(i IN (2, 3), t[i] IS NOT NULL, n[i] IS NOT NULL)], ',')
           AS repaired_fields
FROM repairs
WHERE repaired_fields <> ''
