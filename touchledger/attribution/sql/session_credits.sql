-- Credited touches from one event per session and one order per user.
-- with stg_raw_events = session_openings, stg_conversions = first_orders
SELECT * FROM credited_touches JOIN (SELECT DISTINCT user_id, person_size FROM stg_raw_events) USING (user_id)
