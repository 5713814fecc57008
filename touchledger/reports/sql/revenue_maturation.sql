-- Each week's linear credit from orders within so many days of the touch, against the week's spend.
WITH facts AS (
    SELECT event_date AS day, channel, conversion_date - event_date AS delay, revenue_linear, 0 AS spend_usd
    FROM credited_touches
    UNION ALL SELECT spend_date, channel, NULL, 0, spend_usd FROM stg_ad_spend
)
SELECT date_trunc('week', day)::DATE AS week_start, channel, horizon_days,
    sum(if(delay <= horizon_days, revenue_linear, 0))::DOUBLE AS revenue, sum(revenue_linear)::DOUBLE AS final_revenue,
    fsum(spend_usd) AS total_spend, revenue / nullif(total_spend, 0) AS roas
FROM (SELECT *, unnest([0, 1, 7, 14, 30, 60]) AS horizon_days FROM facts)
WHERE day IS NOT NULL AND channel IS NOT NULL
GROUP BY week_start, channel, horizon_days
