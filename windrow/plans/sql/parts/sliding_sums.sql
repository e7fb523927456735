-- Each user's 10-second sums over `ev`, every 5 seconds.
SELECT 'Sliding' AS window_type, user_id, start_ms, start_ms + 10000 AS end_ms,
    sum(value) AS total, count(*) AS event_count
FROM (SELECT user_id, value, ms - (ms % 5000 + 5000) % 5000 - unnest([0, 5000]) AS start_ms FROM ev)
GROUP BY user_id, start_ms
