-- Each model's credit for the sound tests against the revenue that they caused.
WITH credits AS (
    SELECT channel, campaign, model, sum(credit) AS credit
    FROM touch_credits JOIN holdout_members USING (user_id, channel, campaign)
    WHERE NOT is_withheld AND event_timestamp >= assigned_at
    GROUP BY ALL
), sound AS (
    SELECT channel, campaign, caused_revenue AS caused,
        unnest(['first_touch', 'last_touch', 'linear', 'time_decay', 'u_shaped']) AS model
    FROM holdout_lift JOIN holdout_health_checks USING (channel, campaign)
    WHERE status = 'sound'
), compared AS (
    SELECT channel, model, count(*) AS tests, fsum(caused) AS caused_revenue,
        coalesce(sum(credit), 0)::DOUBLE AS credited_revenue, sqrt(avg((coalesce(credit, 0) - caused) ** 2)) AS rms_error
    FROM sound LEFT JOIN credits USING (channel, campaign, model)
    GROUP BY channel, model
)
SELECT compared.*, rank() OVER (PARTITION BY channel ORDER BY round(rms_error::DECIMAL(38, 8), 2))::INTEGER AS trust_rank,
    if(credited_revenue > 0, caused_revenue / credited_revenue, NULL) AS factor, roas AS reported_roas,
    roas * factor AS calibrated_roas
FROM compared LEFT JOIN channel_model_comparison USING (channel, model)
