-- Each event with the next order of its user.
WITH orders AS (
    SELECT user_id, conversion_timestamp, fsum(order_value) AS worth,
        if(row_number() OVER (PARTITION BY user_id ORDER BY conversion_timestamp) = 1, 'first', 'repeat') AS order_kind
    FROM (SELECT DISTINCT * FROM stg_conversions)
    GROUP BY user_id, conversion_timestamp
), assigned AS (
    SELECT orders.*, channel, count(*) OVER same_order AS order_touches,
        row_number() OVER (same_order ORDER BY event_timestamp, session_id, channel NULLS FIRST) AS place
    FROM stg_raw_events AS events
    ASOF JOIN orders ON events.user_id = orders.user_id AND event_timestamp <= conversion_timestamp
    WINDOW same_order AS (PARTITION BY orders.user_id, conversion_timestamp)
)
SELECT order_kind, channel, count(*) AS touches, count(DISTINCT (user_id, conversion_timestamp)) AS orders,
    fsum(if(place = 1, worth, 0)) AS revenue_first_touch,
    fsum(if(place = order_touches, worth, 0)) AS revenue_last_touch,
    fsum(worth / order_touches) AS revenue_linear
FROM assigned
GROUP BY ALL
