-- The report's rows with their month and their place in it.
SELECT coalesce(strftime(report_date, '%Y-%m'), 'undated') AS report_month,
    row_number() OVER (
        PARTITION BY report_month
        ORDER BY report_date, channel NULLS FIRST, campaign NULLS FIRST, converted_users NULLS FIRST
    ) AS row_no,
    *
FROM mart_roas_by_channel
