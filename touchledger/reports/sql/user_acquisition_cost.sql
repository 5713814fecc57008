-- Each user's shares in the spend of the campaign days that they visited.
WITH shares AS (
    SELECT user_id, billed / count(*) OVER (PARTITION BY event_date, channel, campaign) AS cost
    FROM stg_raw_events
    LEFT JOIN (
        SELECT spend_date AS event_date, channel, campaign, fsum(spend_usd) AS billed FROM stg_ad_spend GROUP BY ALL
    ) USING (event_date, channel, campaign)
)
SELECT user_id, count(*) AS touches, count(cost) AS paid_touches, coalesce(fsum(cost), 0) AS media_cost, order_total
FROM shares
LEFT JOIN (SELECT user_id, fsum(order_value) AS order_total FROM stg_conversions GROUP BY ALL) USING (user_id)
GROUP BY ALL
