-- Campaigns that spent 50 or more in two months running, each against itself.
WITH pairs AS (
    SELECT model, channel, ln(1 + greatest(old.roas, 0)) AS x, ln(1 + greatest(new.roas, 0)) AS y,
        (old.revenue >= old.total_spend) <> (new.revenue >= new.total_spend) AS flips,
        old.month >= first_day AND last_day(new.month) <= last_day AS is_complete
    FROM campaign_months AS old JOIN campaign_months AS new USING (model, channel, campaign)
    CROSS JOIN tracked_period
    WHERE new.month = old.month + INTERVAL 1 MONTH AND old.total_spend >= 50 AND new.total_spend >= 50
)
SELECT model, channel, is_complete, count(*) AS campaign_months,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation, avg(flips::INTEGER) AS flip_share
FROM pairs
GROUP BY model, channel, is_complete
