-- The first day and the last busy day of the fullest stretch of touches and orders without a pause of over 60 days.
WITH days AS (
    SELECT event_date AS day, count(*) AS n, day - lag(day) OVER (ORDER BY day) > 60 AS opens
    FROM (SELECT event_date FROM stg_raw_events UNION ALL SELECT conversion_date FROM stg_conversions)
    GROUP BY event_date
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (ORDER BY day) AS era FROM days
), fullest AS (
    SELECT *, n * 20 >= avg(n) OVER () AS is_busy
    FROM numbered
    WHERE era = (SELECT era FROM numbered GROUP BY era ORDER BY sum(n) DESC, era DESC LIMIT 1)
)
SELECT min(day) AS first_day, max(day) FILTER (is_busy) AS last_day FROM fullest
