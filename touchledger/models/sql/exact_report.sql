-- The report's amounts as decimals, so that sums of them are exact.
SELECT report_date, channel, campaign, converted_users, total_spend::DECIMAL(38, 10) AS total_spend,
    total_impressions, COLUMNS('^revenue_')::DECIMAL(38, 2)
FROM mart_roas_by_channel
