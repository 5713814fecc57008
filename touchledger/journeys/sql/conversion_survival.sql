-- For each day on which somebody ordered, the users who had been watched at least that long without ordering sooner.
WITH watched AS (
    SELECT channel_group AS first_channel, last_day, event_timestamp::DATE BETWEEN first_day AND last_day AS is_dated,
        is_dated AND conversion_timestamp::DATE <= last_day AS has_ordered,
        if(is_dated, least(conversion_timestamp::DATE, last_day) - event_timestamp::DATE, NULL)::INTEGER AS days
    FROM journey_steps CROSS JOIN tracked_period
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY is_dated DESC, step_no) = 1
), listed AS (
    SELECT DISTINCT first_channel, days AS day_no
    FROM watched
    QUALIFY has_ordered OR NOT is_dated AND count(*) FILTER (has_ordered) OVER (PARTITION BY first_channel) = 0
), counted AS (
    SELECT first_channel, day_no, count(*) FILTER (days >= coalesce(day_no, 0)) AS at_risk,
        count(*) FILTER (has_ordered AND days = day_no) AS converters,
        count(*) FILTER (NOT is_dated) AS undated_users, last_day AS as_of
    FROM listed JOIN watched USING (first_channel)
    GROUP BY first_channel, day_no, last_day
)
SELECT first_channel, day_no, at_risk, converters,
    1 - product(1 - converters / nullif(at_risk, 0)) OVER so_far AS converted_share,
    (1 - converted_share) * sqrt(sum(converters / nullif(at_risk, 0) / greatest(at_risk - converters, 1)) OVER so_far)
        AS std_error,
    undated_users, as_of
FROM counted
WINDOW so_far AS (PARTITION BY first_channel ORDER BY day_no)
