WITH ev AS ({{archive}})
SELECT user_id, {{bounds}}, total, event_count, window_type
FROM ({{session_sums}})
