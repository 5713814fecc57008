-- The results of the load, the build, the tests and the freshness check, with the loaded files as raw tables.
-- with raw_events = load_raw_events_csv, conversions = load_conversions_csv, ad_spend = load_ad_spend_csv
SELECT 'test' AS step_name, model AS relation_name, test_name, column_name, failures AS row_count,
    NULL::DOUBLE AS figure, if(passed, 'pass', 'fail') AS status
FROM run_schema_tests
UNION ALL SELECT 'load', 'raw_events', NULL, NULL, count(*), NULL, 'done' FROM raw_events
UNION ALL SELECT 'load', 'conversions', NULL, NULL, count(*), NULL, 'done' FROM conversions
UNION ALL SELECT 'load', 'ad_spend', NULL, NULL, count(*), NULL, 'done' FROM ad_spend
UNION ALL SELECT 'build', model, NULL, NULL, row_count, control_total, 'done' FROM build_all_models
UNION ALL SELECT 'freshness', 'raw_events', NULL, NULL, NULL, age_hours, status
FROM check_source_freshness
WHERE as_of = '2025-03-04 12:00:00'
