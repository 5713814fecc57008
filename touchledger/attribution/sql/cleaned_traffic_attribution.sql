-- Channel credit before and after cleaning.
WITH sides AS (
    SELECT channel, model, count(*) AS touches_before, sum(credit) AS revenue_before FROM touch_credits GROUP BY ALL
    UNION ALL BY NAME SELECT * FROM cleaned_channel_credit
)
SELECT channel, model, coalesce(sum(COLUMNS('^touches_')), 0)::BIGINT, coalesce(sum(COLUMNS('^revenue_')), 0)::DOUBLE
FROM sides
GROUP BY ALL
