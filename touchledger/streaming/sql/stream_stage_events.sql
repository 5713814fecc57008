-- Staging with the received messages in place of the raw events.
-- with raw_events = feed_messages
SELECT * FROM stg_raw_events
