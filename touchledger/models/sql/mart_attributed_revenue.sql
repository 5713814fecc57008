-- Credit and distinct buyers by the date, channel and campaign of the touch.
SELECT event_date, channel, campaign, count(DISTINCT user_id) AS converted_users, sum(COLUMNS('^revenue_'))::DOUBLE
FROM credited_touches
GROUP BY ALL
