WITH arrivals AS (SELECT partition_id, epoch_us(arrived_at) // 1000 AS ms FROM event_log),
silences AS (
    SELECT partition_id, ms AS from_ms, lead(ms) OVER (PARTITION BY partition_id ORDER BY ms) AS next_ms,
        coalesce(next_ms, max(ms) OVER ()) AS until_ms
    FROM arrivals QUALIFY until_ms - from_ms > 60000
)
SELECT silences.partition_id, make_timestamp_ms(from_ms) AS silent_from, make_timestamp_ms(until_ms) AS silent_until,
    until_ms - from_ms AS silent_ms, count(*) AS waiting_records, next_ms IS NOT NULL AS resumed
FROM silences JOIN arrivals ON ms > from_ms AND ms < until_ms
GROUP BY ALL
