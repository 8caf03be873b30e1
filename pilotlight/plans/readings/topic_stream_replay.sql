SELECT msg_id, msg_key, decode(payload) AS payload FROM reading_messages
