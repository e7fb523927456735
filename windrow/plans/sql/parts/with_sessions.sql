-- The rows of `ev` with `session`, which counts each user's sessions from 1.
SELECT * EXCLUDE (opens), count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ms) AS session
FROM (SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) > 30000, true) AS opens FROM ev)
