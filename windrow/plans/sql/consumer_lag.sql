WITH commits AS (
    SELECT group_name, topic, partition_id, committed_at, max(next_offset) AS next_offset
    FROM offset_commits WHERE next_offset IS NOT NULL GROUP BY ALL
),
ends AS (
    SELECT topic, partition_id, arrived_at AS committed_at,
        max(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY arrived_at) + 1 AS end_offset
    FROM (FROM event_log UNION ALL FROM action_log)
)
SELECT group_name, topic, partition_id, make_timestamp(epoch_us(commits.committed_at)) AS committed_at,
    next_offset, end_offset, if(end_offset < next_offset, 0, end_offset - next_offset) AS offset_lag,
    coalesce(next_offset < lag(next_offset) OVER (
        PARTITION BY group_name, topic, partition_id ORDER BY commits.committed_at), false) AS rewound
FROM commits ASOF LEFT JOIN ends USING (topic, partition_id, committed_at)
