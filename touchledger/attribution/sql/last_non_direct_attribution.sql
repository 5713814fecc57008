-- Each buyer's last touch of a named channel other than direct, or else their last touch.
WITH chosen AS (
    SELECT *
    FROM int_user_touchpoints
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY coalesce(channel, 'direct') = 'direct', touchpoint_position DESC
    ) = 1
)
SELECT event_date, channel, campaign, count(*) AS converted_users, count(*) FILTER (NOT is_last_touch) AS moved_users,
    fsum(order_value) AS revenue
FROM chosen
GROUP BY ALL
