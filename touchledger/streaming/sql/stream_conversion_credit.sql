-- Each distinct order with the events of the 720 hours up to it.
SELECT user_id, conversion_timestamp, order_value, channel, count(*) AS touches, max(event_timestamp) AS last_touch_at,
    order_value * touches / sum(touches) OVER (PARTITION BY user_id, conversion_timestamp, order_value)
        AS revenue_linear
FROM (SELECT DISTINCT * FROM stg_conversions) JOIN stg_raw_events USING (user_id)
WHERE event_timestamp BETWEEN conversion_timestamp - INTERVAL 720 HOUR AND conversion_timestamp
GROUP BY user_id, conversion_timestamp, order_value, channel
