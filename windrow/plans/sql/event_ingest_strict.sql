SELECT partition_id, msg_offset, user_id, make_timestamp(us) AS event_time, value AS event_value
FROM ({{valid_events}})
