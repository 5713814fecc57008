-- Users by the first and last of their known devices.
WITH journeys AS (
    SELECT order_value, list(device ORDER BY step_no) AS devices,
        len([place FOR place IN range(1, len(devices)) IF devices[place] <> devices[place + 1]]) AS changes
    FROM journey_steps
    WHERE device IS NOT NULL
    GROUP BY user_id, order_value
)
SELECT devices[1] AS first_device, devices[-1] AS last_device, count(*) AS users,
    count(*) FILTER (changes > 0) AS switching_users, sum(changes)::BIGINT AS switches,
    count(order_value) AS converters, converters / users AS conversion_rate, coalesce(fsum(order_value), 0) AS revenue
FROM journeys
GROUP BY first_device, last_device
