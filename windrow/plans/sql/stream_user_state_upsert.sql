SELECT user_id, count(*) AS event_count, sum(value) AS total,
    make_timestamp_ms(min(ms)) AS first_event_at, make_timestamp_ms(max(ms)) AS last_event_at,
    last(value ORDER BY ms, partition_id, msg_offset) AS latest_value
FROM ({{valid_events}}) GROUP BY user_id
