-- Revenue and spend side by side, with their ratios in cents. A null key matches nothing.
WITH billed AS (
    SELECT spend_date AS report_date, channel, campaign,
        sum(spend_usd::DECIMAL(38, 10))::DOUBLE AS total_spend, sum(impressions)::BIGINT AS total_impressions
    FROM stg_ad_spend
    GROUP BY ALL
), matched AS (
    SELECT report_date, channel, campaign, converted_users,
        coalesce(COLUMNS('^total_'), 0), coalesce(COLUMNS('^revenue_'), 0)
    FROM (SELECT * RENAME (event_date AS report_date) FROM mart_attributed_revenue)
    FULL JOIN billed USING (report_date, channel, campaign)
)
SELECT *,
    round((COLUMNS('^revenue_(.*)') / nullif(total_spend, 0))::DECIMAL(38, 8), 2)::DOUBLE AS "roas_\1",
    round((total_spend / nullif(greatest(total_impressions, 0), 0) * 1000)::DECIMAL(38, 8), 2)::DOUBLE AS cpm,
    round((total_spend / converted_users)::DECIMAL(38, 8), 2)::DOUBLE AS cpa_linear
FROM matched
