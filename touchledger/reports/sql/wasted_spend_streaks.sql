-- Runs of seven or more days with spend and without a buyer's touch.
WITH dry AS (
    SELECT *, lag(report_date) OVER (PARTITION BY channel, campaign ORDER BY report_date) AS dry_before
    FROM campaign_days
    WHERE converted_users IS NULL
), runs AS (
    SELECT *,
        max(report_date) FILTER (dry_before IS DISTINCT FROM report_date - 1)
            OVER (PARTITION BY channel, campaign ORDER BY report_date) AS first_date
    FROM dry
)
SELECT channel, campaign, first_date, max(report_date) AS last_date, count(*)::INTEGER AS day_count,
    sum(total_spend)::DOUBLE AS total_spend, sum(total_impressions)::BIGINT AS total_impressions
FROM runs
GROUP BY ALL
HAVING day_count >= 7
