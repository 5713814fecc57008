-- Runs of a user's events without a pause of more than 30 minutes.
WITH events AS (
    SELECT *,
        count(*) FILTER (event_timestamp > time_before + INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY place) AS pauses
    FROM numbered_events
)
SELECT user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end, count(*) AS touches,
    first(channel ORDER BY place) AS entry_channel, first(campaign ORDER BY place) AS entry_campaign
FROM events
GROUP BY user_id, pauses
