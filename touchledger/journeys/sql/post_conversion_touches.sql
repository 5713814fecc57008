-- Events after their user's last order.
WITH events AS (
    SELECT *, event_timestamp > last_order AS is_post
    FROM stg_raw_events
    LEFT JOIN (SELECT user_id, max(conversion_timestamp) AS last_order FROM stg_conversions GROUP BY ALL)
        USING (user_id)
)
SELECT channel, campaign, count(*) FILTER (is_post) AS post_touches,
    count(DISTINCT user_id) FILTER (is_post) AS post_users,
    count(*) FILTER (is_post AND event_timestamp <= last_order + INTERVAL 24 HOUR) AS within_day,
    count(*) FILTER (is_post AND event_timestamp <= last_order + INTERVAL 168 HOUR) AS within_week,
    count(*) AS all_touches, post_touches / all_touches AS post_share
FROM events
GROUP BY channel, campaign
HAVING post_touches > 0
