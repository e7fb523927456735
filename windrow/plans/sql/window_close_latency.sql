WITH ev AS ({{archive}}),
windows AS (SELECT window_ms AS start_ms, window_ms + 10000 AS end_ms, count(*) AS event_count FROM ev GROUP BY ALL),
closers AS (SELECT ms, min(arrived_ms) OVER (ORDER BY ms DESC) AS closed_ms FROM ev)
SELECT {{bounds}}, event_count, make_timestamp_ms(closed_ms) AS closed_at, closed_ms - end_ms AS wait_ms
FROM windows ASOF LEFT JOIN closers ON end_ms + 2000 <= ms
