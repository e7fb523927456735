WITH originals AS (WITH ev AS ({{archive}}) SELECT * FROM ({{session_sums}})),
merged AS (
    WITH ev AS ({{corrected_archive}})
    SELECT user_id, min(ms) AS start_ms, max(ms) + 30000 AS end_ms, sum(value) AS total,
        count(*) AS event_count, count(*) FILTER (added) AS added_events
    FROM ({{with_sessions}}) GROUP BY user_id, session
)
SELECT user_id, {{bounds}}, total, event_count, added_events,
    (SELECT count(*) FROM originals
     WHERE originals.user_id = merged.user_id
         AND originals.start_ms BETWEEN merged.start_ms AND merged.end_ms) AS original_sessions
FROM merged
