WITH RECURSIVE ev AS ({{archive}}),
runs AS MATERIALIZED ({{with_sessions}}),
starts(user_id, session, start_ms) AS (
    SELECT user_id, session, min(ms) FROM runs GROUP BY user_id, session
    UNION ALL
    SELECT user_id, session, min(ms) FROM starts JOIN runs USING (user_id, session)
    WHERE ms >= start_ms + 300000 GROUP BY user_id, session
)
SELECT runs.user_id, make_timestamp_ms(start_ms) AS window_start, make_timestamp_ms(max(ms)) AS last_event_at,
    sum(value) AS total, count(*) AS event_count,
    coalesce(lead(start_ms) OVER (PARTITION BY runs.user_id ORDER BY start_ms) - max(ms) <= 30000, false) AS continued
FROM runs ASOF JOIN starts ON runs.user_id = starts.user_id AND ms >= start_ms
GROUP BY runs.user_id, start_ms
