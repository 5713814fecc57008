-- The touches of all users who are not deleted, and those without a user.
SELECT * FROM raw_events ANTI JOIN deleted_users USING (user_id)
