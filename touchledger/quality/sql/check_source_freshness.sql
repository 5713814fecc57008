-- The age of the newest raw event at noon on three days.
WITH checks AS (
    SELECT unnest(['2025-03-03 12:00:00', '2025-03-04 12:00:00', '2025-03-05 12:00:00'])::TIMESTAMP AS as_of,
        max(event_timestamp) AS latest_event
    FROM raw_events
)
SELECT *, epoch(as_of - latest_event) / 3600 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM checks
