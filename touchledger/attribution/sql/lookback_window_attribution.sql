-- Channel credit with the windowed journeys in place of the whole ones.
-- with int_user_touchpoints = windowed_touchpoints
SELECT window_days, channel, count(*) AS touches, count(DISTINCT user_id) AS converted_users,
    sum(COLUMNS('^revenue_'))::DOUBLE
FROM credited_touches
GROUP BY ALL
