-- Each campaign under the five models, and without figures under two names that are no model's.
SELECT model, channel, campaign, count(*) AS touches, sum(credit)::DOUBLE AS revenue,
    fsum(weight) AS credited_conversions
FROM touch_credits
GROUP BY ALL
UNION ALL
SELECT unnest(['Linear', 'data_driven']), channel, campaign, count(*), NULL, NULL
FROM int_user_touchpoints
GROUP BY channel, campaign
