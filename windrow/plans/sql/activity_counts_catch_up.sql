WITH ev AS (
    SELECT user_id, ms,
        make_timestamp_ms(ms + if(partition_id = min(partition_id) OVER (), 0, 300000))::DATE AS run_day
    FROM ({{actions}})
),
placed AS (
    SELECT 'Tumbling' AS window_type, ms - ms % 10000 AS start_ms, run_day FROM ev
    UNION ALL
    SELECT 'Sliding', ms - ms % 5000 - unnest([0, 5000]), run_day FROM ev
),
counts AS (
    SELECT window_type, 'all' AS group_key, start_ms, start_ms + 10000 AS end_ms,
        count(*) AS event_count, max(run_day) AS updated_on
    FROM placed GROUP BY window_type, start_ms
    UNION ALL
    SELECT 'Session', user_id, min(ms), max(ms) + 30000, count(*), max(run_day)
    FROM ({{with_sessions}}) GROUP BY user_id, session
)
SELECT window_type, group_key, {{bounds}}, event_count, updated_on FROM counts
