WITH known AS (SELECT * FROM ({{actions}}) WHERE user_id != 'unknown')
SELECT ev.partition_id, ev.msg_offset, ev.user_id, make_timestamp_ms(ev.ms) AS event_time, value AS event_value,
    action, make_timestamp_ms(known.ms) AS action_at
FROM ({{valid_events}}) AS ev
LEFT JOIN known ON ev.user_id = known.user_id AND known.ms BETWEEN ev.ms - 30000 AND ev.ms
QUALIFY row_number() OVER (
    PARTITION BY ev.partition_id, ev.msg_offset
    ORDER BY known.ms DESC, known.partition_id DESC, known.msg_offset DESC) = 1
