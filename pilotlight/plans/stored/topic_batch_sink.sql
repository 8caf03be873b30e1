SELECT num_pce AS msg_key, conso AS payload FROM conso_json
