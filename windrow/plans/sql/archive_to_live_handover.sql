WITH stored AS (SELECT user_id, ms, if(isfinite(value), value, 0) AS value FROM ({{archive}})),
streamed AS MATERIALIZED (SELECT user_id, ms, value FROM ({{valid_events}})),
marks AS (
    SELECT max(ms) - 2000 AS switch_ms, greatest(max(ms), (SELECT max(ms) FROM streamed)) - 2000 AS final_ms FROM stored
),
history AS (WITH ev AS (SELECT * FROM stored) SELECT * FROM ({{all_sums}})),
parts AS (
    SELECT history.* FROM history, marks WHERE end_ms > switch_ms
    UNION ALL
    (WITH ev AS (SELECT * FROM streamed) SELECT * FROM ({{all_sums}}))
),
flagged AS (
    SELECT *, if(window_type = 'Session', start_ms > max(end_ms) OVER earlier, start_ms > max(start_ms) OVER earlier)
        AS opens
    FROM parts
    WINDOW earlier AS (
        PARTITION BY window_type, user_id ORDER BY start_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY window_type, user_id ORDER BY start_ms) AS n FROM flagged
),
live AS (
    SELECT window_type, user_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms, sum(total) AS total
    FROM numbered
    GROUP BY window_type, user_id, n
)
SELECT window_type, user_id, {{bounds}}, total, 'history' AS phase FROM history, marks WHERE end_ms <= switch_ms
UNION ALL
SELECT window_type, user_id, {{bounds}}, total, 'live'
FROM live, marks WHERE end_ms <= final_ms AND (end_ms > switch_ms) IS NOT FALSE
