WITH ev AS ({{finite_archive}}),
sessions AS (
    SELECT user_id, min(ms) AS start_ms, max(ms) + 30000 AS end_ms, count(*) AS event_count,
        avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
        first(value ORDER BY ms, record_id) AS opening_value, last(value ORDER BY ms, record_id) AS closing_value
    FROM ({{with_sessions}}) GROUP BY user_id, session
)
SELECT user_id, {{bounds}}, event_count, mean_value, min_value, max_value, opening_value, closing_value
FROM sessions
WHERE {{has_closed}}
