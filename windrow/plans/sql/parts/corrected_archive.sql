-- The archived events, and once each the uploaded ones that the archive lacks.
WITH archived AS (SELECT user_id, us, value FROM ({{archive}})),
uploaded AS (
    SELECT user_id, epoch_us(event_time), coalesce(event_value, 0) FROM event_backfill
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    EXCEPT SELECT * FROM archived
)
SELECT *, (us - (us % 1000 + 1000) % 1000) // 1000 AS ms
FROM (SELECT *, false AS added FROM archived UNION ALL SELECT *, true FROM uploaded)
