WITH ev AS ({{archive}})
SELECT record_id, user_id, session AS session_number,
    make_timestamp_ms(min(ms) OVER whole) AS window_start,
    make_timestamp_ms(max(ms) OVER whole + 30000) AS window_end,
    row_number() OVER in_order AS event_number, ms - lag(ms) OVER in_order AS gap_ms
FROM ({{with_sessions}})
WINDOW whole AS (PARTITION BY user_id, session), in_order AS (PARTITION BY user_id, session ORDER BY ms, record_id)
