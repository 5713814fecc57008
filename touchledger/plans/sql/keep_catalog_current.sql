-- Raw tables and views change with the merges, the report with the backfill, and all built tables with the refresh.
WITH merged AS (
    SELECT * FROM warehouse_figures WHERE is_built UNION ALL SELECT * FROM corrected_warehouse_figures WHERE NOT is_built
)
SELECT 'built' AS phase, * EXCLUDE (is_built) FROM warehouse_figures
UNION ALL SELECT 'merged', * EXCLUDE (is_built) FROM merged
UNION ALL SELECT 'backfilled', * EXCLUDE (is_built) FROM merged WHERE relation_name <> 'mart_roas_by_channel'
UNION ALL SELECT 'backfilled', 'mart_roas_by_channel', count(*), coalesce(fsum(revenue_linear), 0)
FROM backfill_report_dates
UNION ALL SELECT 'refreshed', * EXCLUDE (is_built) FROM corrected_warehouse_figures
UNION ALL SELECT 'streamed', 'stream_stage_events', count(*), coalesce(fsum(session_duration_seconds), 0)
FROM stream_stage_events
