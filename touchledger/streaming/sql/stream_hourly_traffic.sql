-- Staged events by hour and channel.
SELECT date_trunc('hour', event_timestamp) AS hour_start, channel, count(*) AS touches,
    count(DISTINCT user_id) AS users, coalesce(sum(session_duration_seconds), 0)::BIGINT AS total_seconds
FROM stg_raw_events
GROUP BY ALL
