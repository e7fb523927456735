WITH ev AS ({{finite_archive}}),
bases AS (
    SELECT user_id, start_ms AS base_ms, total AS base_total, event_count AS base_count,
        unnest(['minute', 'hour', 'day']) AS grain, unnest([60000, 3600000, 86400000]) AS length
    FROM ({{tumbling_sums}})
)
SELECT grain, user_id, {{bounds}}, sum(base_total) AS total, sum(base_count)::BIGINT AS event_count,
    count(*) AS active_windows, max(base_total) AS peak_total
FROM (SELECT *, base_ms - (base_ms % length + length) % length AS start_ms, start_ms + length AS end_ms FROM bases)
WHERE {{has_closed}}
GROUP BY ALL
