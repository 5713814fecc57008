-- The stored events and each received message once.
SELECT NULL::BIGINT AS message_id, * FROM raw_events
UNION ALL SELECT * EXCLUDE (received_at) FROM feed_messages
