-- with: decode_json_messages
SELECT DISTINCT * EXCLUDE (msg_id)
FROM decode_json_messages
WHERE num_pce IS NOT NULL AND date_debut_consommation IS NOT NULL
