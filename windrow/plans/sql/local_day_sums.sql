SELECT user_id, timezone('Europe/Berlin', make_timestamptz(us))::DATE AS local_date,
    make_timestamp(epoch_us(timezone('Europe/Berlin', local_date::TIMESTAMP))) AS window_start,
    make_timestamp(epoch_us(timezone('Europe/Berlin', (local_date + 1)::TIMESTAMP))) AS window_end,
    sum(value) AS total, count(*) AS event_count
FROM ({{archive}}) GROUP BY user_id, local_date
