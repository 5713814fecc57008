-- Staged events under the id of their person.
SELECT * REPLACE (person_id AS user_id) FROM stg_raw_events JOIN stitch_user_ids USING (user_id)
