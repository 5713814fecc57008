-- Every sequence of two to four groups, tried as a LIKE pattern on every different journey.
WITH RECURSIVE journeys AS (
    SELECT steps, count(*) AS walkers, count(*) FILTER (converted) AS buyers
    FROM (
        SELECT converted, string_agg('<' || channel_group || '>', '' ORDER BY step_no) AS steps
        FROM journey_steps
        GROUP BY user_id, converted
    )
    GROUP BY steps
), contained (steps, walkers, buyers, groups) AS (
    SELECT *, []::VARCHAR[] FROM journeys
    UNION ALL
    SELECT steps, walkers, buyers, groups || [channel_group]
    FROM contained
    JOIN (SELECT DISTINCT channel_group FROM journey_steps)
        ON steps LIKE '%<' || array_to_string(groups || [channel_group], '>%<') || '>%'
    WHERE len(groups) < 4
)
SELECT array_to_string(groups, ' > ') AS pattern, len(groups)::INTEGER AS pattern_length,
    sum(buyers)::BIGINT AS converters, sum(walkers)::BIGINT AS users, converters / users AS conversion_rate
FROM contained
WHERE len(groups) > 1
GROUP BY groups
HAVING converters > 0 AND converters * 20 >= (SELECT sum(buyers) FROM journeys)
