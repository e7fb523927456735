SELECT user_id, {{bounds}}, sum(value) AS total, count(*) AS event_count, count(*) FILTER (added) AS added_events
FROM (SELECT *, ms - (ms % 10000 + 10000) % 10000 AS start_ms, start_ms + 10000 AS end_ms FROM ({{corrected_archive}}))
GROUP BY ALL
