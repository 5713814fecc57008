-- The main report summed over campaigns.
SELECT *, round((revenue_linear / nullif(total_spend, 0))::DECIMAL(38, 8), 2)::DOUBLE AS roas_linear
FROM (
    SELECT report_date, channel, sum(total_spend)::DOUBLE AS total_spend,
        sum(total_impressions)::BIGINT AS total_impressions, sum(COLUMNS('^revenue_'))::DOUBLE
    FROM exact_report
    GROUP BY ALL
)
