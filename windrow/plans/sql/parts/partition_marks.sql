-- After each day of arrivals in `ev`, every partition's mark and last arrival; null until it has delivered.
WITH daily AS (
    SELECT arrival_day, partition_id, max(ms) AS ms, max(epoch_us(arrived_at) // 1000) AS arrived_ms
    FROM ev GROUP BY ALL
)
SELECT days.arrival_day, known.partition_id, max(ms) - 2000 AS mark_ms, max(arrived_ms) AS arrived_ms
FROM (SELECT DISTINCT arrival_day FROM daily) days
CROSS JOIN (SELECT DISTINCT partition_id FROM event_log) known
LEFT JOIN daily ON daily.partition_id = known.partition_id AND daily.arrival_day <= days.arrival_day
GROUP BY ALL
