-- The first event of each session of users who are not automated.
SELECT * FROM session_openings ANTI JOIN automated_traffic_users USING (user_id)
