-- Moves between neighbours in each user's chain of states.
WITH chains AS (
    SELECT user_id,
        ['start'] || list(channel_group ORDER BY step_no) || [if(converted, 'conversion', 'no_conversion')] AS states
    FROM journey_steps
    GROUP BY user_id, converted
)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT user_id) AS users,
    moves / sum(moves) OVER (PARTITION BY from_state) AS probability
FROM (SELECT user_id, unnest(states[:-2]) AS from_state, unnest(states[2:]) AS to_state FROM chains)
GROUP BY from_state, to_state
