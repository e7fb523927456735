WITH ev AS (SELECT window_ms, arrived_ms // 10000 * 10000 AS arrival_ms FROM ({{archive}})),
sent AS (SELECT window_ms AS start_ms, count(*) AS n, count(*) FILTER (window_ms = arrival_ms) AS same FROM ev GROUP BY 1),
received AS (SELECT arrival_ms AS start_ms, count(*) AS n FROM ev GROUP BY 1)
SELECT make_timestamp_ms(start_ms) AS window_start, coalesce(sent.n, 0) AS by_event_time,
    coalesce(received.n, 0) AS by_arrival, coalesce(same, 0) AS in_both
FROM sent FULL JOIN received USING (start_ms)
