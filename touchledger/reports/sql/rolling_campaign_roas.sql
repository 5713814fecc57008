-- Each campaign day with the campaign's 28 days up to it.
WITH trailing_days AS (
    SELECT today.report_date, channel, campaign, today.report_date - earlier.report_date AS age,
        earlier.total_spend AS spent, earlier.revenue_linear AS earned
    FROM campaign_days AS today JOIN campaign_days AS earlier USING (channel, campaign)
    WHERE age BETWEEN 0 AND 27
)
SELECT report_date, channel, campaign,
    sum(spent) FILTER (age < 7)::DOUBLE AS spend_7d, sum(earned) FILTER (age < 7)::DOUBLE AS revenue_7d,
    sum(spent)::DOUBLE AS spend_28d, sum(earned)::DOUBLE AS revenue_28d,
    revenue_7d / nullif(spend_7d, 0) AS roas_7d, revenue_28d / nullif(spend_28d, 0) AS roas_28d,
    sum(earned) FILTER (age BETWEEN 7 AND 13) / nullif(sum(spent) FILTER (age BETWEEN 7 AND 13), 0) AS roas_prior_7d
FROM trailing_days
GROUP BY report_date, channel, campaign
