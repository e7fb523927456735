WITH ev AS ({{valid_events}})
SELECT user_id, {{bounds}}, total, window_type
FROM ({{session_sums}})
WHERE {{has_closed}}
