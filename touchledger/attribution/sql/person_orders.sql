-- Staged orders under the id of their person.
SELECT orders.* REPLACE (coalesce(person_id, orders.user_id) AS user_id)
FROM stg_conversions AS orders LEFT JOIN stitch_user_ids USING (user_id)
