WITH messages AS (
    SELECT count(*) AS copies, min(epoch_us(arrived_at) // 1000) AS first_ms, max(epoch_us(arrived_at) // 1000) AS last_ms
    FROM event_log WHERE octet_length(payload) > 0 GROUP BY msg_key, payload
)
SELECT make_timestamp_ms(first_ms)::DATE AS arrival_day,
    count(*) AS message_count,
    count(*) FILTER (copies > 1) AS resent_messages,
    sum(copies - 1)::BIGINT AS extra_copies,
    avg(last_ms - first_ms) FILTER (copies > 1) AS mean_lag_ms,
    max(last_ms - first_ms) FILTER (copies > 1) AS max_lag_ms
FROM messages GROUP BY arrival_day
