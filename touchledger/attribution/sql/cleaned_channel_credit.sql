-- Channel credit from one event per human session and one order per user.
-- with stg_raw_events = human_sessions, stg_conversions = first_orders
SELECT channel, model, count(*) AS touches_after, sum(credit) AS revenue_after FROM touch_credits GROUP BY ALL
