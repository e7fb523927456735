SELECT make_timestamp(us)::DATE AS event_date, date_trunc('hour', make_timestamp(us)) AS hour_start,
    count(*) AS event_count, count(DISTINCT user_id) AS user_count, sum(value) AS total,
    make_timestamp(epoch_us(max(arrived_at))) AS last_arrived_at
FROM ({{valid_events}})
GROUP BY ALL
