WITH positions AS (
    SELECT partition_id, last(next_offset ORDER BY committed_at, next_offset) AS next_offset
    FROM offset_commits
    WHERE group_name = 'sum-tumbling' AND topic = 'input_events' AND next_offset IS NOT NULL
    GROUP BY partition_id
),
ev AS (
    SELECT * FROM ({{valid_events}}) LEFT JOIN positions USING (partition_id)
    WHERE next_offset IS NULL OR msg_offset >= next_offset
)
SELECT user_id, {{bounds}}, total
FROM ({{tumbling_sums}})
WHERE {{has_closed}}
