-- Each user's session sums over `ev`.
SELECT 'Session' AS window_type, user_id, min(ms) AS start_ms, max(ms) + 30000 AS end_ms,
    sum(value) AS total, count(*) AS event_count
FROM ({{with_sessions}}) GROUP BY user_id, session
