-- The same figures after all three feeds.
-- with raw_events = append_event_feed, conversions = merge_conversion_changes, ad_spend = merge_spend_restatements
SELECT * FROM warehouse_figures
