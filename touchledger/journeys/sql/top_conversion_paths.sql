-- The hundred paths with the most converters.
WITH changes AS (
    SELECT * FROM journey_steps
    QUALIFY channel_group IS DISTINCT FROM lag(channel_group) OVER (PARTITION BY user_id ORDER BY step_no)
), paths AS (
    SELECT path, count(*) AS users, count(order_value) AS converters, converters / users AS conversion_rate,
        fsum(order_value) AS revenue
    FROM (
        SELECT order_value, string_agg(channel_group, ' > ' ORDER BY step_no) AS path
        FROM changes
        GROUP BY user_id, order_value
    )
    GROUP BY path
)
SELECT row_number() OVER (ORDER BY converters DESC, users DESC, path)::INTEGER AS place, *
FROM paths
WHERE converters > 0
QUALIFY place <= 100
