-- Each user's staged events in order, with the time of the one before.
SELECT *, row_number() OVER in_order AS place, lag(event_timestamp) OVER in_order AS time_before
FROM stg_raw_events
WINDOW in_order AS (
    PARTITION BY user_id ORDER BY event_timestamp, session_id, channel NULLS FIRST, campaign NULLS FIRST
)
