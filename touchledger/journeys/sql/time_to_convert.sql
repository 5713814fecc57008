-- Buyers' hours from first step to order, read off each channel's sorted list.
WITH lags AS (
    SELECT coalesce(channel_group, 'all') AS first_channel, count(*) AS converters, avg(total_steps) AS mean_steps,
        list_sort(list(epoch(conversion_timestamp - event_timestamp) / 3600)) AS sorted,
        avg((event_timestamp::DATE = conversion_timestamp::DATE)::INTEGER) AS same_day_share
    FROM user_profiles
    WHERE converted
    GROUP BY ROLLUP (channel_group)
)
SELECT first_channel, converters, mean_steps, sorted[ceil(0.5 * converters)::BIGINT] AS p50_hours,
    sorted[ceil(0.9 * converters)::BIGINT] AS p90_hours, sorted[ceil(0.99 * converters)::BIGINT] AS p99_hours,
    same_day_share
FROM lags
WHERE converters > 0
