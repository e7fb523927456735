WITH ev AS ({{valid_events}}),
placed AS (SELECT *, ms - (ms % 10000 + 10000) % 10000 AS start_ms FROM ev),
marks AS ({{partition_marks}}),
runs AS ({{slowest_watermarks}})
SELECT * FROM ({{sums_closed_by_runs}})
