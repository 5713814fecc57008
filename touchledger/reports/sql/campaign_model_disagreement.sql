-- Each paid campaign's worst and best model. The models' names are in alphabetical order, which settles ties.
SELECT channel, campaign, total_spend::DOUBLE AS total_spend,
    min(revenue / total_spend) AS roas_min, max(revenue / total_spend) AS roas_max,
    first(model ORDER BY revenue, model) AS worst_model, first(model ORDER BY revenue DESC, model) AS best_model,
    count(*) FILTER (revenue >= round(total_spend, 6))::INTEGER AS paying_models,
    CASE paying_models WHEN 5 THEN 'pays' WHEN 0 THEN 'loses' ELSE 'disputed' END AS verdict
FROM campaign_totals
WHERE channel IS NOT NULL AND campaign IS NOT NULL AND total_spend > 0
GROUP BY channel, campaign, total_spend
