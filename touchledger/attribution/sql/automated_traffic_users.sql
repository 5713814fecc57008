-- Users with 20 sessions in ten minutes or 200 in all.
WITH spans AS (
    SELECT user_id, min(event_timestamp) AS started,
        count(*) OVER (
            PARTITION BY user_id ORDER BY epoch_us(started) RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING
        ) AS inside
    FROM stg_raw_events
    GROUP BY user_id, session_id
)
SELECT user_id, count(*) AS sessions, max(inside) AS peak_sessions,
    first(started ORDER BY inside DESC, started) AS peak_start, if(peak_sessions >= 20, 'burst', 'volume') AS reason
FROM spans
GROUP BY user_id
HAVING peak_sessions >= 20 OR sessions >= 200
