-- Who in each arm was reached by the campaign, and who had visited before.
WITH traced AS (
    SELECT m.user_id, m.channel, m.campaign, is_withheld, has_switched,
        bool_or(e.channel = m.channel AND e.campaign = m.campaign AND event_timestamp >= assigned_at) AS is_reached,
        bool_or(event_timestamp < assigned_at) AS is_known
    FROM holdout_members AS m LEFT JOIN stg_raw_events AS e USING (user_id)
    GROUP BY ALL
), counted AS (
    SELECT channel, campaign, count(*) FILTER (NOT is_withheld) AS offered_users,
        count(*) FILTER (is_withheld) AS withheld_users, count(*) FILTER (has_switched) AS switched_users,
        count(*) FILTER (is_reached AND NOT is_withheld) AS offered_reached,
        count(*) FILTER (is_reached AND is_withheld) AS withheld_reached,
        count(*) FILTER (is_known AND NOT is_withheld) AS offered_known,
        count(*) FILTER (is_known AND is_withheld) AS withheld_known, count(*) FILTER (is_known) / count(*) AS q
    FROM traced
    GROUP BY channel, campaign
)
SELECT * EXCLUDE (q),
    CASE WHEN least(offered_users, withheld_users, q, 1 - q) > 0 THEN
        (offered_known / offered_users - withheld_known / withheld_users)
        / sqrt(q * (1 - q) * (1 / offered_users + 1 / withheld_users))
    END AS balance_z,
    CASE WHEN least(offered_users, withheld_users) = 0 THEN 'one_arm'
        WHEN 4 * withheld_reached * offered_users > offered_reached * withheld_users THEN 'leaky'
        WHEN round(abs(balance_z), 6) > 3 THEN 'unbalanced'
        ELSE 'sound'
    END AS status
FROM counted
