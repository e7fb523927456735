-- The windows of `placed` that the daily `runs` close, without the events that came after their closing.
WITH sums AS (
    SELECT user_id, start_ms, start_ms + 10000 AS end_ms, sum(value) AS total
    FROM placed JOIN runs USING (arrival_day)
    WHERE before_ms IS NULL OR start_ms + 10000 > before_ms
    GROUP BY user_id, start_ms
)
SELECT user_id, {{bounds}}, total, min(arrival_day) AS closed_on
FROM sums JOIN runs ON end_ms <= after_ms
GROUP BY ALL
