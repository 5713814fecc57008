-- Each user's earliest order; of several at that time, the smallest.
SELECT * FROM stg_conversions
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY conversion_timestamp, order_value) = 1
