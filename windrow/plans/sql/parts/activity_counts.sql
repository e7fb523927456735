-- The action log counted by arrival time in the three kinds of window.
WITH counts AS (
    (WITH ev AS (SELECT 'all' AS user_id, epoch_us(arrived_at) // 1000 AS ms, 0 AS value FROM action_log)
     SELECT * FROM (({{tumbling_sums}}) UNION ALL ({{sliding_sums}})))
    UNION ALL
    (WITH ev AS (SELECT user_id, ms, 0 AS value FROM ({{actions}})) SELECT * FROM ({{session_sums}}))
)
SELECT window_type, user_id AS group_key, {{bounds}}, event_count,
    CASE window_type
        WHEN 'Tumbling' THEN 'TUMBLING [10s]: Total events = '
        WHEN 'Sliding' THEN 'SLIDING [10s/5s]: Total events = '
        ELSE 'SESSION [' || user_id || ', gap=30s]: events = '
    END || event_count AS line
FROM counts
