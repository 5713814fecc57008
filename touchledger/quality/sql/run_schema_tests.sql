-- The failures of the sixteen declared tests.
WITH nulls AS (
    SELECT 'stg_raw_events' AS model, count(*) - count(COLUMNS('^(session_id|user_id|channel|event_timestamp)$'))
    FROM stg_raw_events
    UNION ALL BY NAME
    SELECT 'stg_conversions' AS model, count(*) - count(COLUMNS('user_id|order_value')) FROM stg_conversions
    UNION ALL BY NAME
    SELECT 'stg_ad_spend' AS model, count(*) - count(COLUMNS('spend_date|channel|spend_usd')) FROM stg_ad_spend
    UNION ALL BY NAME
    SELECT 'mart_attributed_revenue' AS model, count(*) - count(COLUMNS('event_date|channel'))
    FROM mart_attributed_revenue
    UNION ALL BY NAME
    SELECT 'mart_roas_by_channel' AS model, count(*) - count(COLUMNS('report_date|channel')) FROM mart_roas_by_channel
), counted AS (
    SELECT 'not_null' AS test_name, * FROM nulls UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    UNION ALL
    SELECT 'accepted_values', 'stg_raw_events', 'channel', count(*)
    FROM failing_test_values WHERE test_name = 'accepted_values'
    UNION ALL
    SELECT 'unique', 'stg_conversions', 'user_id', count(*) FROM failing_test_values WHERE test_name = 'unique'
    UNION ALL
    SELECT 'relationships', 'stg_conversions', 'user_id', coalesce(sum(row_count), 0)::BIGINT
    FROM failing_test_values WHERE test_name = 'relationships'
)
SELECT *, failures = 0 AS passed FROM counted
