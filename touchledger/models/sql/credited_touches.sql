-- One row per touch, with its credit under the five models side by side in exact cents.
SELECT * EXCLUDE (model, weight, credit),
    max(credit) FILTER (model = 'first_touch') AS revenue_first_touch,
    max(credit) FILTER (model = 'last_touch') AS revenue_last_touch,
    max(credit) FILTER (model = 'linear') AS revenue_linear,
    max(credit) FILTER (model = 'time_decay') AS revenue_time_decay,
    max(credit) FILTER (model = 'u_shaped') AS revenue_u_shaped
FROM touch_credits
GROUP BY ALL
