-- The first event of each user's session.
SELECT *
FROM stg_raw_events
QUALIFY row_number() OVER (
    PARTITION BY user_id, session_id
    ORDER BY event_timestamp, channel NULLS FIRST, campaign NULLS FIRST, device NULLS FIRST, page_visited NULLS FIRST,
        session_duration_seconds NULLS FIRST
) = 1
