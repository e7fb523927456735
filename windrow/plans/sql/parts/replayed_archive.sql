-- The archived events with `high_ms`, the greatest time among all earlier arrivals.
SELECT *, max(ms) OVER (ORDER BY arrived_ms, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ms
FROM ({{archive}})
