-- Touches that have both ids and a time. trim is given its character, since it would take no-break spaces too.
SELECT * REPLACE (
        lower(trim(channel, ' ')) AS channel,
        lower(trim(campaign, ' ')) AS campaign,
        lower(trim(device, ' ')) AS device,
        trim(page_visited, ' ') AS page_visited,
        session_duration_seconds::BIGINT AS session_duration_seconds
    ),
    event_timestamp::DATE AS event_date,
    hour(event_timestamp)::INTEGER AS event_hour,
    (dayofweek(event_timestamp) + 1)::INTEGER AS event_dow
FROM raw_events
WHERE COLUMNS(['session_id', 'user_id', 'event_timestamp']) IS NOT NULL
