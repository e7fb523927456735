WITH flagged AS (
    SELECT *, start_us > max(end_us) OVER (
        PARTITION BY result_key ORDER BY start_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM ({{latest_results}}) WHERE window_type = 'Session' AND end_us > start_us
)
SELECT result_key, make_timestamp(min(start_us)) AS window_start, make_timestamp(max(end_us)) AS window_end,
    sum(total) AS total, count(*) AS piece_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY result_key ORDER BY start_us) AS session FROM flagged)
GROUP BY result_key, session
