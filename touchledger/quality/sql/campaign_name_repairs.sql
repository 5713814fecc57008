-- Touched names that were never billed, each with the most billed name that has the same letters and digits.
WITH names AS (
    SELECT channel, campaign, count(user_id) AS touches, sum(spend_usd::DECIMAL(38, 10)) AS spend,
        [regexp_replace(name, '[^\p{L}\p{N}]', '', 'g') FOR name IN [channel, campaign]] AS bare
    FROM (SELECT * FROM stg_raw_events UNION ALL BY NAME SELECT * FROM stg_ad_spend)
    GROUP BY channel, campaign
)
SELECT touched.channel, touched.campaign, touched.touches, billed.channel AS billed_channel,
    billed.campaign AS billed_campaign, billed.spend::DOUBLE AS billed_spend
FROM names AS touched JOIN names AS billed USING (bare)
WHERE touched.spend IS NULL AND billed.spend > 0 AND bare[1] <> '' AND bare[2] <> ''
QUALIFY row_number() OVER (
    PARTITION BY touched.channel, touched.campaign ORDER BY billed.spend DESC, billed.channel DESC, billed.campaign DESC
) = 1
