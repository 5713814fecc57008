-- Readable conversion lines.
SELECT file_name, fields[1] AS user_id, lower(fields[2]) = 'true' AS converted,
    try_strptime(fields[3], '%Y-%m-%d %H:%M:%S') AS conversion_timestamp, try_cast(fields[4] AS DOUBLE) AS order_value
FROM delivered_fields
WHERE target = 'conversions' AND len(fields) = 4
    AND (fields[2] IS NULL OR lower(fields[2]) IN ('true', 'false'))
    AND fields[3] IS NOT DISTINCT FROM strftime(conversion_timestamp, '%Y-%m-%d %H:%M:%S')
    AND (fields[4] IS NULL OR regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(order_value))
