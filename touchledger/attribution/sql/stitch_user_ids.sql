-- Each id with the least id that shared sessions lead to.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT session_id, user_id FROM stg_raw_events WHERE session_id <> '' AND user_id <> ''
), links AS (
    SELECT DISTINCT one.user_id, other.user_id AS linked_id
    FROM sightings AS one JOIN sightings AS other USING (session_id)
), reached (user_id, origin) AS (
    SELECT user_id, user_id FROM stg_raw_events
    UNION SELECT linked_id, origin FROM reached JOIN links USING (user_id) WHERE origin < linked_id
)
SELECT user_id, min(origin) AS person_id, count(*) OVER (PARTITION BY person_id) AS person_size
FROM reached
GROUP BY user_id
