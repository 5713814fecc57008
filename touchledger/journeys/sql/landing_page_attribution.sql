-- Users by the page and channel of their first step.
SELECT regexp_extract(page_visited, '^[^?#]*') AS landing_page, channel_group, count(*) AS users,
    count(*) FILTER (total_steps = 1) AS single_step_users, count(order_value) AS converters,
    converters / users AS conversion_rate, coalesce(fsum(order_value), 0) AS revenue,
    avg(session_duration_seconds) FILTER (session_duration_seconds >= 0) AS mean_seconds
FROM user_profiles
GROUP BY landing_page, channel_group
