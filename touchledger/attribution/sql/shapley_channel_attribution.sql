-- Each channel's gain in every coalition, weighted by the share of joining orders that give that coalition.
WITH players AS (
    SELECT channel_group, count(DISTINCT user_id) AS users, count(*) OVER () AS player_count,
        1 << (row_number() OVER (ORDER BY channel_group) - 1) AS flag
    FROM journey_steps
    GROUP BY channel_group
), sets AS (
    SELECT flags, count(*) AS users, count(*) FILTER (converted) AS converters
    FROM (
        SELECT converted, bit_or(flag) AS flags
        FROM journey_steps JOIN players USING (channel_group)
        GROUP BY user_id, converted
    )
    GROUP BY flags
), worths AS (
    SELECT coalition, coalesce(sum(converters) / sum(users), 0) AS worth
    FROM (SELECT unnest(range(1 << count(*))) AS coalition FROM players) LEFT JOIN sets ON flags & coalition = flags
    GROUP BY coalition
)
SELECT channel_group, users,
    fsum(
        (joined.worth - before.worth) * factorial(bit_count(before.coalition))
        * factorial((player_count - bit_count(joined.coalition))::INTEGER) / factorial(player_count::INTEGER)
    ) AS shapley_value,
    shapley_value * (SELECT sum(users) FROM sets) AS attributed_conversions
FROM players
JOIN worths AS before ON before.coalition & flag = 0
JOIN worths AS joined ON joined.coalition = before.coalition | flag
GROUP BY channel_group, users
