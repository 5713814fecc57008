-- Readable touchpoint lines. A time is readable if writing it out again gives the same text.
SELECT file_name, fields[1] AS session_id, fields[2] AS user_id,
    try_strptime(fields[3], '%Y-%m-%d %H:%M:%S') AS event_timestamp, fields[4] AS channel, fields[5] AS campaign,
    fields[6] AS device, fields[7] AS page_visited, try_cast(fields[8] AS INTEGER) AS session_duration_seconds
FROM delivered_fields
WHERE target = 'raw_events' AND len(fields) = 8
    AND fields[3] IS NOT DISTINCT FROM strftime(event_timestamp, '%Y-%m-%d %H:%M:%S')
    AND (fields[8] IS NULL OR regexp_full_match(fields[8], '-?\d+') AND session_duration_seconds IS NOT NULL)
