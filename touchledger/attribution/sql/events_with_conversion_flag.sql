-- Every staged event with each order that it precedes, if any.
SELECT session_id, events.user_id, event_timestamp, channel, campaign, orders.* EXCLUDE (user_id),
    order_value IS NOT NULL AS is_converted_user
FROM stg_raw_events AS events
LEFT JOIN stg_conversions AS orders ON orders.user_id = events.user_id AND conversion_timestamp >= event_timestamp
