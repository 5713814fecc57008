-- Each paid campaign's spend over the weights of its touches.
SELECT model, channel, campaign, total_spend::DOUBLE AS total_spend, count(DISTINCT user_id) AS touched_users,
    coalesce(fsum(weight), 0) AS credited_conversions, total_spend / nullif(credited_conversions, 0) AS cpa
FROM campaign_totals LEFT JOIN touch_credits USING (model, channel, campaign)
WHERE channel IS NOT NULL AND campaign IS NOT NULL AND total_spend > 0
GROUP BY model, channel, campaign, total_spend
