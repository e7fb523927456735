WITH actions AS MATERIALIZED ({{audited_actions}}),
results AS MATERIALIZED ({{decoded_results}}),
records AS (
    SELECT 'activity' AS group_name, topic, partition_id, msg_offset, ms, reason = 'unparseable' AS is_bad FROM actions
    UNION ALL
    SELECT 'counter', topic, partition_id, msg_offset, ms, false FROM actions
    UNION ALL
    SELECT 'feed', topic, partition_id, msg_offset, epoch_us(arrived_at) // 1000, reason IS NOT NULL
    FROM results WHERE topic IN ('tumbling_window_out', 'sliding_window_out', 'session_window_out')
)
SELECT group_name, topic, partition_id, make_timestamp_ms(ms)::DATE AS run_day,
    count(*) AS records_read, count(*) FILTER (is_bad) AS bad_records,
    1 + max(max(msg_offset)) OVER (PARTITION BY group_name, topic, partition_id ORDER BY run_day) AS next_offset
FROM records
GROUP BY group_name, topic, partition_id, run_day
