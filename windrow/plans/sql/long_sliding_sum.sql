WITH placed AS (
    SELECT user_id, value, date_trunc('minute', make_timestamp_ms(ms)) - to_minutes(unnest(range(60))) AS window_start
    FROM ({{finite_archive}})
)
SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, sum(value) AS total,
    count(*) AS event_count
FROM placed GROUP BY user_id, window_start
