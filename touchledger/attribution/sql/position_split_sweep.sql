-- Channel credit under four U-shapes.
WITH weighed AS (
    SELECT *, string_split(split_name, '/')::DOUBLE[] AS percents,
        percents[list_position(['first', 'middle', 'last'], touchpoint_type)] AS own_percent,
        CASE
            WHEN total_touchpoints = 1 THEN 1
            WHEN total_touchpoints = 2 THEN own_percent / (percents[1] + percents[3])
            ELSE own_percent / 100 / if(touchpoint_type = 'middle', total_touchpoints - 2, 1)
        END AS weight
    FROM (SELECT *, unnest(['40/20/40', '30/40/30', '60/20/20', '20/20/60']) AS split_name FROM int_user_touchpoints)
)
SELECT split_name, channel, fsum(weight) AS credited_conversions, fsum(order_value * weight) AS revenue
FROM weighed
GROUP BY ALL
