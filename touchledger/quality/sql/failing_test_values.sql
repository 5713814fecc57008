-- The rows that break a test of values, summed per test and value.
WITH offending (test_name, failing_value, seen) AS (
    SELECT 'unique', user_id, conversion_timestamp FROM stg_conversions QUALIFY count(*) OVER (PARTITION BY user_id) > 1
    UNION ALL
    SELECT 'relationships', user_id, conversion_timestamp FROM stg_conversions ANTI JOIN stg_raw_events USING (user_id)
    UNION ALL
    SELECT 'accepted_values', channel, event_timestamp
    FROM stg_raw_events
    WHERE channel NOT IN ('paid_search', 'organic_search', 'email', 'social_media', 'direct', 'referral', 'paid_social')
)
SELECT test_name, failing_value, count(*) AS row_count, min(seen) AS first_seen, max(seen) AS last_seen
FROM offending
WHERE failing_value IS NOT NULL
GROUP BY ALL
