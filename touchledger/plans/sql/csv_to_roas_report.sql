-- The main report with the loaded files in place of the raw tables.
-- with raw_events = load_raw_events_csv, conversions = load_conversions_csv, ad_spend = load_ad_spend_csv
SELECT * FROM mart_roas_by_channel
