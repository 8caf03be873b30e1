SELECT num_pce, doc_uid, coalesce(regexp_full_match(doc_uid, '[0-9a-fA-F]{32}'), false) AS is_valid
FROM conso_json
