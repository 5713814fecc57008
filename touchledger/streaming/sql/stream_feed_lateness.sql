-- Messages by their hour of arrival and their lag.
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages, count(*) - count(lag) AS undated,
    count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 24 AND lag <= 48) AS late_warn,
    count(*) FILTER (lag > 48) AS late_error, max(event_timestamp) AS newest_event,
    CASE
        WHEN newest_event >= hour_start - INTERVAL 23 HOUR THEN 'pass'
        WHEN newest_event >= hour_start - INTERVAL 47 HOUR THEN 'warn'
        ELSE 'error'
    END AS status
FROM (SELECT *, epoch(received_at - event_timestamp) / 3600 AS lag FROM feed_messages)
GROUP BY hour_start
