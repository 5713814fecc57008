-- Each user's steps summed up.
SELECT user_id, total_steps, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    first(channel_group ORDER BY step_no) AS first_channel, last(channel_group ORDER BY step_no) AS last_channel,
    list(channel_group ORDER BY step_no) FILTER (is_new_group) AS channel_groups,
    count(DISTINCT campaign) AS campaigns, count(DISTINCT event_timestamp::DATE) AS active_days,
    coalesce(sum(session_duration_seconds), 0)::BIGINT AS total_seconds, converted, order_value
FROM (SELECT *, step_no = min(step_no) OVER (PARTITION BY user_id, channel_group) AS is_new_group FROM journey_steps)
GROUP BY ALL
