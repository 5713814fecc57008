-- The report's amounts and the journeys' buyers at four levels.
WITH facts AS (
    SELECT * EXCLUDE (converted_users) FROM exact_report
    UNION ALL BY NAME SELECT event_date AS report_date, channel, campaign, user_id FROM int_user_touchpoints
), levels AS (
    SELECT
        CASE grouping(report_month, channel, campaign)
            WHEN 0 THEN 'campaign' WHEN 1 THEN 'channel' WHEN 3 THEN 'month' ELSE 'total'
        END AS rollup_level,
        report_month, channel, campaign, count(DISTINCT user_id) AS converted_users,
        coalesce(sum(total_spend), 0)::DOUBLE AS total_spend,
        coalesce(sum(total_impressions), 0)::BIGINT AS total_impressions,
        coalesce(sum(COLUMNS('^revenue_')), 0)::DOUBLE
    FROM (SELECT *, date_trunc('month', report_date)::DATE AS report_month FROM facts)
    GROUP BY ROLLUP (report_month, channel, campaign)
    HAVING count(*) > 0
)
SELECT *, revenue_linear / nullif(total_spend, 0) AS roas_linear,
    if(total_impressions > 0, total_spend / total_impressions * 1000, NULL) AS cpm,
    total_spend / nullif(converted_users, 0) AS cpa
FROM levels
