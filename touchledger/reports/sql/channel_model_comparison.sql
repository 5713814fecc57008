-- Each channel's revenue under each model, in proportion to the others'.
WITH channels AS (
    SELECT channel, model, sum(revenue) AS earned, sum(total_spend) AS spent FROM campaign_totals GROUP BY ALL
)
SELECT channel, model, earned::DOUBLE AS revenue, spent::DOUBLE AS total_spend,
    earned / nullif(sum(earned) OVER (PARTITION BY model), 0) AS revenue_share,
    rank() OVER (PARTITION BY model ORDER BY earned DESC)::INTEGER AS revenue_rank,
    earned / nullif(spent, 0) AS roas,
    earned / nullif(sum(earned) FILTER (model = 'last_touch') OVER (PARTITION BY channel), 0) AS versus_last_touch
FROM channels
