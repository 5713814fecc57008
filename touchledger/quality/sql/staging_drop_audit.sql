-- Every raw row under the first outcome that applies to it.
WITH outcomes (source_table, outcome, amount, whole_row) AS (
    SELECT 'raw_events',
        CASE WHEN session_id IS NULL THEN 'null_session_id' WHEN user_id IS NULL THEN 'null_user_id'
            WHEN event_timestamp IS NULL THEN 'null_timestamp' ELSE 'kept' END,
        NULL::DOUBLE, dense_rank() OVER (ORDER BY raw)
    FROM raw_events AS raw
    UNION ALL
    SELECT 'conversions',
        CASE WHEN converted IS NOT TRUE THEN 'not_converted' WHEN conversion_timestamp IS NULL THEN 'null_timestamp'
            WHEN order_value IS NULL THEN 'null_order_value' ELSE 'kept' END,
        order_value, dense_rank() OVER (ORDER BY raw)
    FROM conversions AS raw
    UNION ALL
    SELECT 'ad_spend',
        CASE sign(spend_usd) WHEN 1 THEN 'kept' WHEN 0 THEN 'zero_spend' WHEN -1 THEN 'negative_spend'
            ELSE 'null_spend' END,
        spend_usd, dense_rank() OVER (ORDER BY raw)
    FROM ad_spend AS raw
)
SELECT source_table, outcome, count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated_rows,
    fsum(amount) AS amount
FROM outcomes
GROUP BY source_table, outcome
