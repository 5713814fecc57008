-- Every touch with each order that it precedes, numbered per user.
SELECT
    session_id, user_id, event_timestamp, event_date, channel, campaign, device, page_visited,
    session_duration_seconds, conversion_timestamp, conversion_date, order_value,
    row_number() OVER (
        journey ORDER BY event_timestamp, session_id, channel NULLS FIRST, campaign NULLS FIRST, device NULLS FIRST,
            page_visited NULLS FIRST, session_duration_seconds NULLS FIRST, conversion_timestamp, order_value
    ) AS touchpoint_position,
    count(*) OVER journey AS total_touchpoints,
    touchpoint_position = 1 AS is_first_touch,
    touchpoint_position = total_touchpoints AS is_last_touch,
    if(is_first_touch, 'first', if(is_last_touch, 'last', 'middle')) AS touchpoint_type
FROM stg_raw_events JOIN stg_conversions USING (user_id)
WHERE event_timestamp <= conversion_timestamp
WINDOW journey AS (PARTITION BY user_id)
