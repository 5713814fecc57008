-- Credit by the stage of the page's section.
SELECT coalesce(funnel_stage, 'unmapped') AS funnel_stage, coalesce(stage_order, 0) AS stage_order, channel,
    count(*) AS touches, count(DISTINCT user_id) AS converted_users, sum(COLUMNS('^revenue_'))::DOUBLE
FROM credited_touches
LEFT JOIN page_stages ON '/' || page_section = lower(regexp_extract(page_visited, '^/[^/?#]*'))
GROUP BY ALL
