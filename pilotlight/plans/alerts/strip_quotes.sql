SELECT msg_id, replace(decode(payload), '"', '') AS payload FROM alert_messages
