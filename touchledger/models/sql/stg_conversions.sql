-- Completed orders that have a time and a value.
SELECT user_id, conversion_timestamp, conversion_timestamp::DATE AS conversion_date, order_value
FROM conversions
WHERE converted AND COLUMNS(['conversion_timestamp', 'order_value']) IS NOT NULL
