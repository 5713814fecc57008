-- The report's rows by whether, and why not, their spend and revenue met.
WITH states AS (
    SELECT *,
        CASE
            WHEN total_spend > 0 AND converted_users IS NOT NULL THEN 'matched'
            WHEN report_date IS NULL OR channel IS NULL OR campaign IS NULL THEN 'null_key'
            WHEN converted_users IS NULL THEN 'spend_only'
            WHEN is_billed THEN 'revenue_off_day'
            ELSE 'revenue_only'
        END AS match_state
    FROM exact_report
    LEFT JOIN (SELECT DISTINCT channel, campaign, true AS is_billed FROM stg_ad_spend) USING (channel, campaign)
)
SELECT channel, match_state, count(*) AS report_rows, count(DISTINCT campaign) AS campaigns,
    sum(COLUMNS('total_spend|revenue_linear'))::DOUBLE
FROM states
GROUP BY ALL
