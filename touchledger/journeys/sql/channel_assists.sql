-- Buyers by the part that each channel had in their journey.
WITH roles AS (
    SELECT user_id, channel, bool_or(is_first_touch) AS opens, bool_or(NOT is_last_touch) AS assists,
        bool_or(is_last_touch) AS closes, count(*) OVER (PARTITION BY user_id) = 1 AS is_alone
    FROM int_user_touchpoints
    GROUP BY user_id, channel
)
SELECT channel, count(*) FILTER (opens) AS opened, count(*) FILTER (assists) AS assisted,
    count(*) FILTER (closes) AS closed, count(*) FILTER (is_alone) AS alone,
    fsum(if(assists, order_value, 0)) AS assisted_revenue, fsum(if(closes, order_value, 0)) AS closed_revenue,
    assisted / nullif(closed, 0) AS assist_ratio
FROM roles JOIN (SELECT user_id, order_value FROM int_user_touchpoints WHERE is_last_touch) USING (user_id)
GROUP BY channel
