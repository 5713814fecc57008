-- The two arms of each test, compared by their members' first orders from their start on.
WITH valued AS (
    SELECT *, (
        SELECT first(order_value ORDER BY conversion_timestamp, order_value) FROM stg_conversions AS orders
        WHERE orders.user_id = members.user_id AND conversion_timestamp >= assigned_at
    ) AS worth
    FROM holdout_members AS members
), arms AS (
    SELECT channel, campaign, is_withheld, count(*) AS n, count(worth) AS converters, converters / n AS p,
        favg(coalesce(worth, 0)) AS mean_worth
    FROM valued
    GROUP BY channel, campaign, is_withheld
)
SELECT channel, campaign, coalesce(o.n, 0) AS offered_users, coalesce(w.n, 0) AS withheld_users,
    coalesce(o.converters, 0) AS offered_converters, coalesce(w.converters, 0) AS withheld_converters,
    o.p - w.p AS lift, sqrt(o.p * (1 - o.p) / o.n + w.p * (1 - w.p) / w.n) AS std_error,
    lift * o.n AS caused_conversions, (o.mean_worth - w.mean_worth) * o.n AS caused_revenue
FROM (SELECT * FROM arms WHERE NOT is_withheld) AS o
FULL JOIN (SELECT * FROM arms WHERE is_withheld) AS w USING (channel, campaign)
