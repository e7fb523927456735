WITH ev AS (
    SELECT user_id, epoch_us(event_time) AS us, (us - (us % 1000 + 1000) % 1000) // 1000 AS ms,
        if(isfinite(event_value), event_value, 0) AS value
    FROM event_outbox WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT lower(window_type) || '_window_out' AS topic, window_type, user_id, {{bounds}}, total
FROM ({{all_sums}})
WHERE {{has_closed}}
