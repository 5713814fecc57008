-- The ten best campaigns of each channel and model among those that spent 50 or more.
WITH returns AS (
    SELECT model, channel, campaign, round(total_spend, 6)::DOUBLE AS spent, revenue::DOUBLE AS earned,
        round((earned / spent)::DECIMAL(38, 8), 2)::DOUBLE AS roas
    FROM campaign_totals
    WHERE channel IS NOT NULL AND campaign IS NOT NULL AND spent >= 50
)
SELECT model, channel,
    row_number() OVER (PARTITION BY model, channel ORDER BY roas DESC, spent DESC, campaign)::INTEGER AS place,
    campaign, spent AS total_spend, earned AS revenue, roas
FROM returns
QUALIFY place <= 10
