-- Channel credit with persons in place of users.
-- with stg_raw_events = person_events, stg_conversions = person_orders
SELECT channel, count(*) AS touches, count(DISTINCT user_id) AS converted_persons,
    count(DISTINCT user_id) FILTER (person_size > 1) AS stitched_persons, sum(COLUMNS('^revenue_'))::DOUBLE
FROM session_credits
GROUP BY ALL
