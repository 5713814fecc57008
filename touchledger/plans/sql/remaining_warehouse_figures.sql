-- The figures of a warehouse built afresh without the deleted users.
-- with raw_events = remaining_events, conversions = remaining_conversions
SELECT * FROM warehouse_figures
