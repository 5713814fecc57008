-- Order revenue and credited revenue per model.
WITH per_user AS (
    SELECT model, fsum(weight) AS weights, fsum(order_value * weight) AS unrounded, sum(credit) AS reported
    FROM touch_credits
    GROUP BY model, user_id
), touched AS (
    SELECT order_value
    FROM stg_conversions AS orders
    SEMI JOIN stg_raw_events AS events ON events.user_id = orders.user_id AND event_timestamp <= conversion_timestamp
)
SELECT model,
    (SELECT coalesce(fsum(order_value), 0) FROM stg_conversions) AS order_total,
    (SELECT coalesce(fsum(order_value), 0) FROM touched) AS touched_total,
    coalesce(fsum(unrounded), 0) AS unrounded_credit,
    coalesce(sum(reported), 0)::DOUBLE AS reported_credit,
    count(*) FILTER (weights < 0.999999) AS short_users
FROM unnest(['first_touch', 'last_touch', 'linear', 'time_decay', 'u_shaped']) AS models (model)
LEFT JOIN per_user USING (model)
GROUP BY model
