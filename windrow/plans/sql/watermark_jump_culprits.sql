WITH reigns AS (
    SELECT *, count(*) FILTER (leads) OVER (ORDER BY arrived_ms, record_id) AS reign
    FROM (SELECT *, coalesce(ms > high_ms, true) AS leads FROM ({{replayed_archive}}))
),
losses AS (
    SELECT reign, count(*) AS events, sum(value) AS amount
    FROM reigns WHERE window_ms + 10000 <= high_ms - 2000 GROUP BY reign
)
SELECT record_id, user_id, ms - arrived_ms AS ahead_ms,
    coalesce(events, 0) AS dropped_events, coalesce(amount, 0) AS dropped_value
FROM reigns LEFT JOIN losses USING (reign)
WHERE leads AND ms - arrived_ms > 60000
