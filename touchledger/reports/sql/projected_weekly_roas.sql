-- Each day's linear credit within 60 days, times the growth at all the ages that the day has not reached.
WITH facts AS (
    SELECT *, (SELECT last_day FROM tracked_period) - day AS age
    FROM (
        SELECT event_date AS day, channel, conversion_date - event_date AS delay, revenue_linear, 0 AS spend_usd
        FROM credited_touches
        UNION ALL SELECT spend_date, channel, 0, 0, spend_usd FROM stg_ad_spend
    )
    WHERE channel IS NOT NULL AND delay <= 60 AND age >= 0
), steps AS (
    SELECT channel, step, sum(if(delay <= step, revenue_linear, 0)) AS so_far,
        sum(if(delay < step, revenue_linear, 0)) AS earlier
    FROM (SELECT *, unnest(range(61)) AS step FROM facts)
    WHERE age >= step
    GROUP BY channel, step
    HAVING so_far > 0 AND earlier > 0
), growth AS (
    SELECT channel, age, product(so_far / earlier) AS factor
    FROM (SELECT DISTINCT channel, age FROM facts) JOIN steps USING (channel)
    WHERE step > age
    GROUP BY channel, age
)
SELECT date_trunc('week', day)::DATE AS week_start, channel, fsum(spend_usd) AS total_spend,
    sum(revenue_linear)::DOUBLE AS revenue, fsum(revenue_linear * coalesce(factor, 1)) AS projected_revenue,
    revenue / nullif(total_spend, 0) AS roas, projected_revenue / nullif(total_spend, 0) AS projected_roas,
    (SELECT last_day FROM tracked_period) AS as_of
FROM facts LEFT JOIN growth USING (channel, age)
GROUP BY week_start, channel
