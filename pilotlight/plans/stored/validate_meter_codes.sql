SELECT num_pce, doc_uid, regexp_full_match(num_pce, '[0-9]{4}') AND num_pce <> '0000' AS is_valid
FROM conso_json
