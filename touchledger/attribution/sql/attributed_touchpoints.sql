-- Each touch's credit side by side.
SELECT user_id, touchpoint_position, session_id, event_date, conversion_date, channel, campaign, order_value,
    COLUMNS('^revenue_')::DOUBLE
FROM credited_touches
