-- Readable spend lines.
SELECT file_name, try_strptime(fields[1], '%Y-%m-%d')::DATE AS spend_date, fields[2] AS channel, fields[3] AS campaign,
    try_cast(fields[4] AS DOUBLE) AS spend_usd, try_cast(fields[5] AS INTEGER) AS impressions
FROM delivered_fields
WHERE target = 'ad_spend' AND len(fields) = 5
    AND fields[1] IS NOT DISTINCT FROM strftime(spend_date, '%Y-%m-%d')
    AND (fields[4] IS NULL OR regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(spend_usd))
    AND (fields[5] IS NULL OR regexp_full_match(fields[5], '-?\d+') AND impressions IS NOT NULL)
