-- The conversions of all users who are not deleted, and those without a user.
SELECT * FROM conversions ANTI JOIN deleted_users USING (user_id)
