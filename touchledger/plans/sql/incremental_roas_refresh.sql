-- The main report computed afresh from the corrected tables.
-- with raw_events = append_event_feed, conversions = merge_conversion_changes, ad_spend = merge_spend_restatements
SELECT * FROM mart_roas_by_channel
