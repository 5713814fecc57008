-- The latest restatement of each key or, where there is none, all of the key's stored rows.
SELECT spend_date, channel, campaign, spend_usd, impressions, restatement_id
FROM (SELECT * FROM ad_spend UNION ALL BY NAME SELECT * FROM spend_restatements)
QUALIFY rank() OVER (
    PARTITION BY spend_date, lower(trim(channel, ' ')), lower(trim(campaign, ' '))
    ORDER BY reported_at DESC NULLS LAST, restatement_id DESC
) = 1
