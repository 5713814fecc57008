-- Each campaign's share of its channel's spend and its return, in a month and in the month before.
WITH shares AS (
    SELECT month, channel, campaign, roas, total_spend / sum(total_spend) OVER (PARTITION BY month, channel) AS share
    FROM campaign_months
    WHERE model = 'linear'
), pairs AS (
    SELECT month AS report_month, channel, old.share AS s0, new.share AS s1, old.roas AS r0, new.roas AS r1,
        (sum(s0 * r0) OVER same_channel + sum(s1 * r1) OVER same_channel) / 2 AS level
    FROM (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM shares) AS old
    FULL JOIN shares AS new USING (month, channel, campaign)
    WINDOW same_channel AS (PARTITION BY month, channel)
)
SELECT report_month, channel, fsum(s0 * r0) AS roas_before, fsum(s1 * r1) AS roas,
    coalesce(fsum((s0 + s1) / 2 * (r1 - r0)), 0) AS return_effect,
    fsum(if(s0 IS NULL, s1 * (r1 - level), 0)) AS start_effect,
    fsum(if(s1 IS NULL, s0 * (level - r0), 0)) AS stop_effect,
    coalesce(fsum((s1 - s0) * ((r0 + r1) / 2 - level)), 0) AS mix_effect,
    report_month - INTERVAL 1 MONTH >= first_day AND last_day(report_month) <= last_day AS is_complete
FROM pairs CROSS JOIN tracked_period
WHERE level IS NOT NULL
GROUP BY report_month, channel, is_complete
