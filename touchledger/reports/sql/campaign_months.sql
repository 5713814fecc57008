-- Each campaign's spend and revenue in the months in which it has spend, with one row per model.
SELECT * REPLACE (replace(model, 'revenue_', '') AS model), revenue / total_spend AS roas
FROM (
    SELECT date_trunc('month', report_date)::DATE AS month, channel, campaign, sum(COLUMNS('^total_spend|^revenue_'))
    FROM campaign_days
    GROUP BY ALL
)
UNPIVOT (revenue FOR model IN (COLUMNS('^revenue_')))
WHERE total_spend > 0
