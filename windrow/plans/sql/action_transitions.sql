WITH pairs AS (
    SELECT user_id, action AS from_action, lead(action) OVER visit AS to_action, lead(ms) OVER visit - ms AS gap_ms
    FROM ({{session_actions}})
    WINDOW visit AS (PARTITION BY user_id, session ORDER BY place)
)
SELECT from_action, to_action, count(*) AS transition_count, count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS probability, avg(gap_ms) AS mean_gap_ms
FROM pairs WHERE to_action IS NOT NULL GROUP BY from_action, to_action
