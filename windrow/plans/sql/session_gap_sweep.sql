WITH pauses AS (SELECT user_id, ms, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS pause FROM ({{archive}})),
numbered AS (
    SELECT *, count(*) FILTER (pause > gap_seconds * 1000)
        OVER (PARTITION BY gap_seconds, user_id ORDER BY ms) AS session
    FROM (SELECT *, unnest([5, 10, 30, 60, 300, 1800]) AS gap_seconds FROM pauses)
),
sessions AS (
    SELECT gap_seconds, max(ms) - min(ms) AS active_ms, count(*) AS size
    FROM numbered GROUP BY gap_seconds, user_id, session
)
SELECT gap_seconds, count(*) AS session_count, count(*) FILTER (size = 1) AS single_event_sessions,
    avg(active_ms) AS mean_active_ms, max(active_ms) AS max_active_ms, max(size) AS max_events
FROM sessions GROUP BY gap_seconds
