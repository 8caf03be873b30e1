-- with: current_periods, bound_lines, json_readings
WITH versions AS (
    SELECT 1 AS source_rank, 'wide' AS source, 0 AS place, * FROM current_periods
    UNION ALL BY NAME
    SELECT 2 AS source_rank, 'export' AS source,
           row_number() OVER (ORDER BY file_name, line_no) AS place, *
    FROM bound_lines WHERE binding = 'header'
    UNION ALL BY NAME
    SELECT if(origin = 'archive', 3, 4) AS source_rank, origin AS source,
           row_number() OVER (ORDER BY received_at, msg_id, volume_brut NULLS FIRST,
                              volume_converti NULLS FIRST, energie NULLS FIRST) AS place, *
    FROM json_readings
), kept AS (
    SELECT num_pce, date_debut_consommation, date_fin_consommation, source,
           volume_brut, volume_converti, energie
    FROM versions
    WHERE num_pce <> '' AND date_fin_consommation > date_debut_consommation
    QUALIFY row_number() OVER (PARTITION BY num_pce, date_debut_consommation, date_fin_consommation
                               ORDER BY source_rank, place DESC) = 1
)
SELECT * FROM kept k
WHERE source <> 'topic' OR NOT EXISTS (
    SELECT 1 FROM kept official
    WHERE official.source <> 'topic' AND official.num_pce = k.num_pce
      AND official.date_debut_consommation < k.date_fin_consommation
      AND official.date_fin_consommation > k.date_debut_consommation)
