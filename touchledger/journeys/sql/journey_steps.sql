-- Every user's events up to their first order, numbered.
SELECT user_id,
    row_number() OVER (
        journey ORDER BY event_timestamp, session_id, channel NULLS FIRST, campaign NULLS FIRST, device NULLS FIRST,
            page_visited NULLS FIRST, session_duration_seconds NULLS FIRST
    ) AS step_no,
    count(*) OVER journey AS total_steps, session_id, event_timestamp, channel,
    if(
        channel IN ('paid_search', 'organic_search', 'email', 'social_media', 'direct', 'referral', 'paid_social'),
        channel,
        'other'
    ) AS channel_group,
    campaign, device, page_visited, session_duration_seconds, order_value IS NOT NULL AS converted,
    conversion_timestamp, order_value
FROM stg_raw_events LEFT JOIN first_orders USING (user_id)
WHERE NOT converted OR event_timestamp <= conversion_timestamp
WINDOW journey AS (PARTITION BY user_id)
