-- Each touch's weights side by side.
SELECT user_id, touchpoint_position, session_id, order_value, total_touchpoints,
    max(weight) FILTER (model = 'first_touch') AS weight_first_touch,
    max(weight) FILTER (model = 'last_touch') AS weight_last_touch,
    max(weight) FILTER (model = 'linear') AS weight_linear,
    max(raw_decay) AS weight_time_decay_raw,
    max(weight) FILTER (model = 'time_decay') AS weight_time_decay,
    max(weight) FILTER (model = 'u_shaped') AS weight_u_shaped
FROM touch_credits
GROUP BY ALL
