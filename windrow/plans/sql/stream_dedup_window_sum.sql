WITH ev AS (SELECT DISTINCT user_id, us, ms, value FROM ({{valid_events}}))
SELECT user_id, {{bounds}}, total, event_count
FROM ({{tumbling_sums}})
WHERE {{has_closed}}
