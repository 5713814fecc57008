-- One row per user: the first step, which also carries the user's outcome.
SELECT * FROM journey_steps WHERE step_no = 1
