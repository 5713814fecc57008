-- All events and the credited ones by channel, weekday and hour.
WITH facts AS (
    SELECT channel, event_timestamp, user_id FROM stg_raw_events
    UNION ALL BY NAME SELECT channel, event_timestamp, revenue_linear, revenue_time_decay FROM credited_touches
), dayparts AS (
    SELECT channel, (dayofweek(event_timestamp) + 1)::INTEGER AS event_dow,
        hour(event_timestamp)::INTEGER AS event_hour, count(user_id) AS touches, count(DISTINCT user_id) AS users,
        count(revenue_linear) AS credited_touches, coalesce(sum(COLUMNS('^revenue_')), 0)::DOUBLE
    FROM facts
    GROUP BY ALL
)
SELECT *, revenue_linear / touches AS revenue_per_touch FROM dayparts
