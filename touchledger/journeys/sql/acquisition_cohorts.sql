-- Each user in each of the nine weeks from their first step.
WITH weeks AS (
    SELECT *, unnest(range(9))::INTEGER AS week_no, (conversion_timestamp::DATE - event_timestamp::DATE) // 7 AS delay
    FROM user_profiles
)
SELECT date_trunc('week', event_timestamp)::DATE AS cohort_week, channel_group AS first_channel, week_no,
    count(*) AS cohort_users, count(*) FILTER (delay <= week_no) AS converters,
    fsum(if(delay <= week_no, order_value, 0)) AS revenue, converters / cohort_users AS conversion_rate
FROM weeks
GROUP BY cohort_week, first_channel, week_no
