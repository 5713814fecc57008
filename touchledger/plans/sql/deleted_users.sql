-- The users whose latest change is a deletion.
SELECT user_id FROM conversion_changes
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1 AND is_deleted
