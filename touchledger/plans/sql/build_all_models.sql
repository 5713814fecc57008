-- The size and control total of each model.
SELECT * REPLACE (coalesce(control_total, 0)::DOUBLE AS control_total)
FROM (
    SELECT 'stg_raw_events', 'staging', 'view', count(*), fsum(session_duration_seconds) FROM stg_raw_events
    UNION ALL SELECT 'stg_conversions', 'staging', 'view', count(*), fsum(order_value) FROM stg_conversions
    UNION ALL SELECT 'stg_ad_spend', 'staging', 'view', count(*), fsum(spend_usd) FROM stg_ad_spend
    UNION ALL SELECT 'int_user_touchpoints', 'intermediate', 'table', count(*), fsum(touchpoint_position)
    FROM int_user_touchpoints
    UNION ALL SELECT 'mart_attributed_revenue', 'marts', 'table', count(*), fsum(revenue_linear)
    FROM mart_attributed_revenue
    UNION ALL SELECT 'mart_roas_by_channel', 'marts', 'table', count(*), fsum(revenue_linear) FROM mart_roas_by_channel
) AS built (model, layer, stored_as, row_count, control_total)
