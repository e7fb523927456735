WITH ev AS ({{archive}}),
sessions AS ({{session_sums}}),
levels AS (
    SELECT at_ms, sum(sum(change)) OVER (ORDER BY at_ms) AS open
    FROM (SELECT unnest([start_ms, end_ms]) AS at_ms, unnest([1, -1]) AS change FROM sessions) GROUP BY at_ms
),
covered AS (
    SELECT start_ms, unnest(range(start_ms - (start_ms % 60000 + 60000) % 60000, end_ms, 60000)) AS minute_ms
    FROM sessions
)
SELECT make_timestamp_ms(minute_ms) AS minute_start, count(*) FILTER (start_ms >= minute_ms) AS started_sessions,
    count(*) AS active_sessions, max(open)::BIGINT AS peak_sessions
FROM covered ASOF JOIN levels ON greatest(start_ms, minute_ms) >= at_ms
GROUP BY minute_ms
