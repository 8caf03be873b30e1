-- The JSON readings of the topic and of the archive, decoded; a mistyped field is null.
WITH texts AS (
    SELECT 'topic' AS origin, msg_id, make_timestamp(epoch_us(received_at)) AS received_at,
           decode(payload) AS text
    FROM reading_messages
    UNION ALL
    SELECT 'archive', NULL, NULL, conso FROM conso_json
), members AS (
    SELECT *, coalesce(json_valid(text) AND regexp_matches(text, '^\s*\{'), false) AS is_object,
           json_extract(if(is_object, text, '{}'), [
               '$.num_pce', '$.arf_type_releve', '$.date_debut_consommation',
               '$.date_fin_consommation', '$.volume_brut', '$.volume_converti', '$.energie']) AS v
    FROM texts
), typed AS (
    SELECT *,
           [if(json_type(x) = 'VARCHAR', x ->> '$', NULL) FOR x IN v] AS s,
           [if(json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(x AS DOUBLE)),
               try_cast(x AS DOUBLE), NULL) FOR x IN v] AS n
    FROM members
), timed AS (
    SELECT *,
           [if(regexp_full_match(x, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'),
               make_timestamp(epoch_us(try_cast(x AS TIMESTAMPTZ))), NULL) FOR x IN s] AS t
    FROM typed
)
SELECT origin, msg_id, received_at, text, is_object, s[1] AS num_pce, n[2] AS arf_type_releve,
       t[3] AS date_debut_consommation, t[4] AS date_fin_consommation,
       n[5] AS volume_brut, n[6] AS volume_converti, n[7] AS energie
FROM timed
