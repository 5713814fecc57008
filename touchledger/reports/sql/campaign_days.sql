-- The report's rows that have a whole key, with exact amounts.
SELECT * FROM exact_report WHERE COLUMNS(['report_date', 'channel', 'campaign']) IS NOT NULL
