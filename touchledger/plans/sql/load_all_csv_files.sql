-- Each delivered file with its data lines, and how many of them are readable.
WITH files AS (
    SELECT file_name, target, count(DISTINCT line_no) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
    FROM landing_lines
    WHERE target IN ('raw_events', 'conversions', 'ad_spend')
    GROUP BY ALL
), loaded AS (
    SELECT file_name, 'raw_events' AS target, count(*) AS records FROM load_raw_events_csv GROUP BY ALL
    UNION ALL SELECT file_name, 'conversions', count(*) FROM load_conversions_csv GROUP BY ALL
    UNION ALL SELECT file_name, 'ad_spend', count(*) FROM load_ad_spend_csv GROUP BY ALL
)
SELECT file_name, target, data_lines, coalesce(records, 0) AS loaded_rows, data_lines - loaded_rows AS rejected_lines
FROM files LEFT JOIN loaded USING (file_name, target)
