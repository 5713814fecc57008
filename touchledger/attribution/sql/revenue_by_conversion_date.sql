-- Credit by the date of the order.
SELECT conversion_date, channel, campaign, count(DISTINCT user_id) AS converted_users,
    sum(COLUMNS('^revenue_'))::DOUBLE,
    sum(if(date_diff('month', event_date, conversion_date) > 0, revenue_linear, 0))::DOUBLE AS prior_month_linear
FROM credited_touches
GROUP BY ALL
