WITH present AS (
    SELECT topic, partition_id, msg_offset, min(arrived_at) AS arrived_at,
        lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS earlier
    FROM (FROM event_log UNION ALL FROM action_log UNION ALL FROM result_log UNION ALL FROM metric_log)
    GROUP BY topic, partition_id, msg_offset
)
SELECT topic, partition_id, earlier + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - earlier - 1 AS missing_count, make_timestamp(epoch_us(arrived_at)) AS resumed_at
FROM present WHERE msg_offset - earlier > 1
