-- Campaign credit under time decay for five half-lives.
WITH weighed AS (
    SELECT *, 2 ** ((event_date - conversion_date) / half_life_days) AS raw_weight,
        coalesce(raw_weight / nullif(sum(raw_weight) OVER (PARTITION BY user_id, half_life_days), 0), 0) AS weight
    FROM (SELECT *, unnest([1, 3, 7, 14, 30]) AS half_life_days FROM int_user_touchpoints)
), credited AS (
    SELECT half_life_days, channel, campaign, sum(round((order_value * weight)::DECIMAL(38, 8), 2)) AS credit
    FROM weighed
    GROUP BY ALL
)
SELECT half_life_days, channel, campaign, credit::DOUBLE AS revenue,
    credit / nullif(sum(credit) OVER (PARTITION BY half_life_days), 0) AS revenue_share
FROM credited
