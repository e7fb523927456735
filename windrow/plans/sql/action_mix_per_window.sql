SELECT window_start, action, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
FROM (SELECT *, make_timestamp_ms(ms // 10000 * 10000) AS window_start FROM ({{actions}}))
GROUP BY window_start, action
