-- The size and control total of the three raw tables and the six models.
SELECT 'raw_events' AS relation_name, count(*) AS row_count,
    coalesce(fsum(session_duration_seconds), 0) AS control_total, false AS is_built
FROM raw_events
UNION ALL SELECT 'conversions', count(*), coalesce(fsum(order_value), 0), false FROM conversions
UNION ALL SELECT 'ad_spend', count(*), coalesce(fsum(spend_usd), 0), false FROM ad_spend
UNION ALL SELECT model, row_count, control_total, stored_as = 'table' FROM build_all_models
