-- The step at which each user reaches each stage, found from the step that reached the stage before.
WITH RECURSIVE stages AS (
    SELECT *, dense_rank() OVER (ORDER BY stage_order) AS stage_no FROM page_stages
), visits AS (
    SELECT user_id, step_no, stage_no
    FROM journey_steps JOIN stages ON '/' || page_section = lower(regexp_extract(page_visited, '^/[^/?#]*'))
), reached (user_id, stage_no, step_no) AS (
    SELECT user_id, 0::BIGINT, 0::BIGINT FROM user_profiles
    UNION ALL
    SELECT user_id, visits.stage_no, min(visits.step_no)
    FROM reached JOIN visits USING (user_id)
    WHERE visits.stage_no = reached.stage_no + 1 AND visits.step_no > reached.step_no
    GROUP BY ALL
), users AS (
    SELECT channel_group AS first_channel, converted, max(stage_no) AS depth,
        unnest((SELECT list(DISTINCT {stage_no: stage_no, stage_order: stage_order}) FROM stages)) AS stage
    FROM user_profiles JOIN reached USING (user_id)
    GROUP BY user_id, channel_group, converted
)
SELECT first_channel, stage.stage_order, count(*) AS all_users,
    count(*) FILTER (depth >= stage.stage_no) AS reached_users,
    count(*) FILTER (depth >= stage.stage_no AND converted) AS converters,
    reached_users / nullif(count(*) FILTER (depth >= stage.stage_no - 1), 0) AS step_rate
FROM users
GROUP BY first_channel, stage.stage_order
