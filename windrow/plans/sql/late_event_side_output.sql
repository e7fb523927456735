WITH ev AS ({{valid_events}}), runs AS ({{daily_watermarks}})
SELECT partition_id, msg_offset, user_id, make_timestamp(us) AS event_time, value AS event_value,
    make_timestamp_ms(before_ms) AS watermark_at
FROM ev JOIN runs USING (arrival_day)
WHERE ms - (ms % 5000 + 5000) % 5000 + 5000 <= before_ms
