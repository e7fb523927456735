WITH sorted AS (
    SELECT user_id, count(*) AS n, list_sort(list(arrived_ms - ms)) AS delays FROM ({{archive}}) GROUP BY user_id
)
SELECT user_id, n AS event_count, delays[1] AS min_delay_ms, delays[ceil(0.5 * n)::BIGINT] AS median_delay_ms,
    delays[ceil(0.95 * n)::BIGINT] AS p95_delay_ms, delays[n] AS max_delay_ms,
    CASE WHEN median_delay_ms < 0 THEN 'ahead' WHEN median_delay_ms > 2000 THEN 'behind' ELSE 'ok' END AS verdict
FROM sorted
