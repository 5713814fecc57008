-- Each user's first, last and last paid event.
SELECT user_id, count(*) AS touches,
    min(event_timestamp) AS first_seen, first(channel ORDER BY place) AS first_channel,
    max(event_timestamp) AS last_seen, last(channel ORDER BY place) AS last_channel,
    max(event_timestamp) FILTER (is_paid) AS last_paid_at,
    last(channel ORDER BY place) FILTER (is_paid) AS last_paid_channel,
    last(campaign ORDER BY place) FILTER (is_paid) AS last_paid_campaign
FROM (SELECT *, channel IN ('paid_search', 'paid_social', 'social_media', 'email') AS is_paid FROM numbered_events)
GROUP BY user_id
