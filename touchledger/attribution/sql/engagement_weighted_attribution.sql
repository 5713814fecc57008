-- Credit in proportion to session length, limited to half an hour.
WITH weighed AS (
    SELECT *, least(greatest(coalesce(session_duration_seconds, 0), 0), 1800) AS engaged,
        sum(engaged) OVER (PARTITION BY user_id) AS all_engaged,
        if(all_engaged = 0, 1 / total_touchpoints, engaged / all_engaged) AS weight
    FROM int_user_touchpoints
)
SELECT channel, campaign, count(*) AS touches, sum(engaged)::BIGINT AS engaged_seconds,
    fsum(weight) AS credited_conversions, fsum(order_value * weight) AS revenue
FROM weighed
GROUP BY ALL
