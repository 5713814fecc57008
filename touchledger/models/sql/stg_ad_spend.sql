-- Spend rows above zero, each with its cost per thousand impressions.
SELECT * REPLACE (
        lower(trim(channel, ' ')) AS channel,
        lower(trim(campaign, ' ')) AS campaign,
        impressions::BIGINT AS impressions
    ),
    if(impressions > 0, round((spend_usd / impressions * 1000)::DECIMAL(38, 8), 2)::DOUBLE, NULL) AS cpm
FROM ad_spend
WHERE spend_usd > 0
