-- Spend and revenue over all dates, with one row per channel, campaign and model.
SELECT * REPLACE (replace(model, 'revenue_', '') AS model)
FROM (SELECT channel, campaign, sum(COLUMNS('^total_spend|^revenue_')) FROM exact_report GROUP BY ALL)
UNPIVOT (revenue FOR model IN (COLUMNS('^revenue_')))
