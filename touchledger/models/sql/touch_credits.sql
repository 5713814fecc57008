-- One row per touch and model, with the touch's final weight and its credit in exact cents.
WITH weighed AS (
    SELECT *,
        is_first_touch::DOUBLE AS first_touch,
        is_last_touch::DOUBLE AS last_touch,
        1 / total_touchpoints AS linear,
        2 ** ((event_date - conversion_date) / 7) AS raw_decay,
        coalesce(raw_decay / nullif(sum(raw_decay) OVER (PARTITION BY user_id), 0), 0) AS time_decay,
        [2e-1 / (total_touchpoints - 2), 4e-1, 1][1 + is_first_touch::INTEGER + is_last_touch::INTEGER] AS u_shaped
    FROM int_user_touchpoints
)
SELECT *, round((order_value * weight)::DECIMAL(38, 8), 2) AS credit
FROM weighed UNPIVOT (weight FOR model IN (first_touch, last_touch, linear, time_decay, u_shaped))
