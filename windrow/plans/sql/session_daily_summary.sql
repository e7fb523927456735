WITH ev AS ({{finite_archive}}),
sessions AS (
    SELECT *, make_timestamp_ms(start_ms)::DATE AS session_day, end_ms - 30000 - start_ms AS active_ms,
        start_ms = min(start_ms) OVER (PARTITION BY user_id) AS is_first
    FROM ({{session_sums}})
)
SELECT session_day, count(*) AS session_count, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (is_first) AS new_users, count(*) FILTER (event_count = 1) / count(*) AS single_event_share,
    list_sort(list(active_ms))[ceil(0.5 * count(*))::BIGINT] AS median_active_ms,
    list_sort(list(active_ms))[ceil(0.95 * count(*))::BIGINT] AS p95_active_ms,
    avg(total) AS mean_total
FROM sessions GROUP BY session_day
