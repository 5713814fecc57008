-- February from the corrected report, and all other dates from the original one.
SELECT *
FROM (SELECT *, false AS rebuilt FROM mart_roas_by_channel UNION ALL SELECT *, true FROM incremental_roas_refresh)
WHERE rebuilt = coalesce(report_date BETWEEN '2025-02-01' AND '2025-02-28', false)
