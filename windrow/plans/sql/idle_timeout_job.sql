WITH event_log AS (SELECT * FROM relay_log),
ev AS ({{valid_events}}),
placed AS (SELECT *, ms - (ms % 10000 + 10000) % 10000 AS start_ms FROM ev),
marks AS (
    SELECT * FROM ({{partition_marks}})
    QUALIFY max(arrived_ms) OVER (PARTITION BY arrival_day)
        - coalesce(arrived_ms, (SELECT min(epoch_us(arrived_at) // 1000) FROM ev)) <= 60000
),
runs AS ({{slowest_watermarks}})
SELECT * FROM ({{sums_closed_by_runs}})
