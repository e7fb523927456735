SELECT (row_number() OVER (ORDER BY event_id, props NULLS FIRST) - 1)::VARCHAR AS msg_key, props AS message
FROM events
