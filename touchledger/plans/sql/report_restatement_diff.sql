-- The keys whose figures differ between the original and the corrected report.
WITH sides AS (
    SELECT *, -1 AS side FROM mart_roas_by_channel UNION ALL SELECT *, 1 FROM incremental_roas_refresh
), compared AS (
    SELECT report_date, channel, campaign,
        sum(total_spend) FILTER (side < 0) AS spend_before, sum(total_spend) FILTER (side > 0) AS spend_after,
        sum(revenue_linear) FILTER (side < 0) AS linear_before, sum(revenue_linear) FILTER (side > 0) AS linear_after,
        abs(sum(side * COLUMNS('^revenue_(.*)'))) > 1e-6 AS "\1"
    FROM sides
    GROUP BY ALL
)
SELECT report_date, channel, campaign,
    CASE WHEN spend_before IS NULL THEN 'added' WHEN spend_after IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    spend_before, spend_after, linear_before, linear_after,
    list_where(
        ['first_touch', 'last_touch', 'linear', 'time_decay', 'u_shaped'],
        [first_touch, last_touch, linear, time_decay, u_shaped]
    ) AS changed_models
FROM compared
WHERE change_kind <> 'changed' OR abs(spend_after - spend_before) > 1e-6 OR changed_models <> []
