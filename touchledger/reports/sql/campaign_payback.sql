-- The first day of each paid campaign from which its lowest later balance is not negative.
WITH movements AS (
    SELECT channel, campaign, report_date AS day, total_spend AS spent, 0 AS earned FROM campaign_days
    UNION ALL SELECT channel, campaign, conversion_date, 0, revenue_linear FROM credited_touches
), balances AS (
    SELECT *, round(sum(earned - spent) OVER (same_campaign ORDER BY day), 6) AS balance,
        min(day) FILTER (spent > 0) OVER same_campaign AS first_spend_date
    FROM movements
    WINDOW same_campaign AS (PARTITION BY channel, campaign)
), outlooks AS (
    SELECT *, min(balance) OVER (PARTITION BY channel, campaign ORDER BY day DESC) AS lowest_from_here FROM balances
)
SELECT channel, campaign, first_spend_date, sum(spent)::DOUBLE AS total_spend, sum(earned)::DOUBLE AS total_revenue,
    min(day) FILTER (day >= first_spend_date AND lowest_from_here >= 0) AS payback_date,
    (payback_date - first_spend_date)::INTEGER AS days_to_payback
FROM outlooks
WHERE first_spend_date IS NOT NULL
GROUP BY channel, campaign, first_spend_date
