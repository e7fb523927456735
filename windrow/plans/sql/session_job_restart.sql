WITH RECURSIVE ev AS MATERIALIZED ({{valid_events}}),
runs AS ({{daily_watermarks}}),
-- The sessions after each run's merge. A row without a user carries the run's number to the next step.
merged(run, user_id, start_ms, end_ms, total) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, 0::BIGINT, 0::BIGINT, 0::DOUBLE
    UNION ALL (
        WITH this_run AS (SELECT runs.* FROM runs JOIN merged ON runs.run = merged.run + 1 WHERE user_id IS NULL),
        spans AS (
            SELECT run, user_id, ms AS start_ms, ms + 30000 AS end_ms, value AS total
            FROM ev JOIN this_run USING (arrival_day)
            UNION ALL
            SELECT this_run.run, user_id, start_ms, end_ms, total
            FROM merged JOIN this_run ON this_run.run = merged.run + 1
            WHERE user_id IS NULL OR end_ms > before_ms
        ),
        flagged AS (
            SELECT *, start_ms > max(end_ms) OVER (
                PARTITION BY user_id ORDER BY start_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
            FROM spans
        )
        SELECT run, user_id, min(start_ms), max(end_ms), sum(total)
        FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY start_ms) AS session FROM flagged)
        GROUP BY run, user_id, session
    )
)
SELECT user_id, {{bounds}}, total, arrival_day AS closed_on
FROM merged JOIN runs USING (run)
WHERE user_id IS NOT NULL AND end_ms <= after_ms AND (before_ms IS NULL OR end_ms > before_ms)
