-- The rows of users without a change, and the latest state of the others unless that is a deletion.
SELECT *, NULL::BIGINT AS last_change_id FROM conversions ANTI JOIN conversion_changes USING (user_id)
UNION ALL
SELECT user_id, converted, conversion_timestamp, order_value, change_id
FROM conversion_changes
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
