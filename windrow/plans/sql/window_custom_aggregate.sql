WITH placed AS (
    SELECT event_type, user_id, if(isfinite(value), value, NULL) AS amount,
        time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(ts))) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL
)
SELECT event_type, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS event_count,
    count(DISTINCT user_id) AS user_count, min(amount) AS min_value, max(amount) AS max_value,
    avg(amount) AS mean_value
FROM placed GROUP BY event_type, window_start
