-- The touches within each lookback window, numbered afresh. Each user and window is a journey of its own.
WITH kept AS (
    SELECT *,
        row_number() OVER (journey ORDER BY touchpoint_position) AS place,
        count(*) OVER journey AS touches
    FROM (SELECT *, unnest([1, 7, 30, 90]) AS window_days FROM int_user_touchpoints)
    WHERE event_timestamp + to_hours(24 * window_days) >= conversion_timestamp
    WINDOW journey AS (PARTITION BY user_id, window_days)
)
SELECT window_days, (user_id, window_days) AS user_id, channel, event_date, conversion_date, order_value,
    place AS touchpoint_position, touches AS total_touchpoints, place = 1 AS is_first_touch,
    place = touches AS is_last_touch
FROM kept
