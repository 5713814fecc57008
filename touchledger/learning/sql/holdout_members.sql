-- Each user's earliest complete assignment to each test.
SELECT *, count(DISTINCT is_withheld) OVER member > 1 AS has_switched
FROM (
    SELECT * REPLACE (lower(trim(channel, ' ')) AS channel, lower(trim(campaign, ' ')) AS campaign)
    FROM holdout_assignments
    WHERE COLUMNS(*) IS NOT NULL
)
WINDOW member AS (PARTITION BY user_id, channel, campaign)
QUALIFY row_number() OVER (member ORDER BY assigned_at, assignment_id) = 1
