-- Users by their number of steps in each channel group and in all.
WITH counted AS (
    SELECT coalesce(channel_group, 'all') AS channel_group, least(count(*), 10)::INTEGER AS frequency, order_value
    FROM journey_steps AS steps
    GROUP BY user_id, order_value, ROLLUP (steps.channel_group)
)
SELECT channel_group, frequency, count(*) AS users, count(order_value) AS converters,
    converters / users AS conversion_rate, coalesce(fsum(order_value), 0) AS revenue
FROM counted
GROUP BY channel_group, frequency
