-- Days whose CPM is over four times, or under a quarter of, the median of the 14 days before.
WITH days AS (
    SELECT spend_date, channel, campaign, fsum(spend_usd) AS total_spend, total_spend / sum(impressions) * 1000 AS cpm
    FROM stg_ad_spend
    WHERE COLUMNS(['spend_date', 'channel', 'campaign']) IS NOT NULL AND impressions > 0
    GROUP BY spend_date, channel, campaign
)
SELECT *, median(cpm) OVER earlier AS baseline_cpm, count(*) OVER earlier::INTEGER AS baseline_days,
    if(cpm > baseline_cpm, 'high', 'low') AS direction
FROM days
WINDOW earlier AS (
    PARTITION BY channel, campaign ORDER BY spend_date
    RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_days >= 7 AND round(cpm / baseline_cpm, 6) NOT BETWEEN 0.25 AND 4
