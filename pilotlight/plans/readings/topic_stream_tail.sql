SELECT msg_id, msg_key, decode(payload) AS payload
FROM reading_messages
WHERE received_at >= TIMESTAMPTZ '2024-03-28 12:00:00+00'
