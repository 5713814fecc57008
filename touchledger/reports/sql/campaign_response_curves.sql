-- A least-squares line of log revenue on log spend for each campaign.
WITH points AS (
    SELECT *, ln(total_spend) AS x, ln(1 + greatest(revenue_linear, 0)) AS y FROM campaign_days WHERE total_spend > 0
)
SELECT channel, campaign, count(*)::INTEGER AS day_count, covar_pop(y, x) / var_pop(x) AS elasticity,
    avg(y) - elasticity * avg(x) AS intercept, if(count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared
FROM points
GROUP BY channel, campaign
HAVING day_count >= 14 AND max(total_spend) - min(total_spend) > 0.005
