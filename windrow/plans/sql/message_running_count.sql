SELECT partition_id, msg_offset,
    row_number() OVER (ORDER BY arrived_at, partition_id, msg_offset) AS message_count,
    '{"metric":"TotalMessages","count":' || message_count || ',"timestamp":"' || regexp_replace(
        strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%dT%H:%M:%S.%f'), '\.000000$|000$', '')
        || 'Z"}' AS message
FROM action_log
