-- Each user's 10-second sums over `ev`.
SELECT 'Tumbling' AS window_type, user_id, ms - (ms % 10000 + 10000) % 10000 AS start_ms,
    start_ms + 10000 AS end_ms, sum(value) AS total, count(*) AS event_count
FROM ev GROUP BY user_id, start_ms
