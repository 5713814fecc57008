-- Users who met both channels of a pair, and by subtraction those who met exactly one.
WITH met AS (
    SELECT user_id, channel_group, converted, count(*) OVER same_group AS users,
        count(*) FILTER (converted) OVER same_group AS converters
    FROM (SELECT DISTINCT user_id, channel_group, converted FROM journey_steps)
    WINDOW same_group AS (PARTITION BY channel_group)
)
SELECT a.channel_group AS channel_a, b.channel_group AS channel_b, count(*) AS users_both,
    max(a.users + b.users) - 2 * users_both AS users_one, users_both / (users_both + users_one) AS overlap,
    avg(a.converted::INTEGER) AS rate_both,
    (max(a.converters + b.converters) - 2 * count(*) FILTER (a.converted)) / nullif(users_one, 0) AS rate_one,
    rate_both / nullif(rate_one, 0) AS lift
FROM met AS a JOIN met AS b ON a.user_id = b.user_id AND a.channel_group < b.channel_group
GROUP BY channel_a, channel_b
