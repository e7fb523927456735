-- The archived events that have a user and a time.
SELECT record_id, partition_id, user_id, epoch_us(event_time) AS us,
    (us - (us % 1000 + 1000) % 1000) // 1000 AS ms,
    epoch_us(arrived_at) // 1000 AS arrived_ms,
    ms - (ms % 10000 + 10000) % 10000 AS window_ms,
    coalesce(event_value, 0) AS value
FROM event_archive
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
