WITH ev AS (
    SELECT *, row_number() OVER (ORDER BY arrived_ms, record_id) AS place,
        max(ms) OVER (PARTITION BY partition_id ORDER BY arrived_ms, record_id) - 2000 AS mark_ms
    FROM ({{archive}})
),
finals AS (SELECT partition_id, max(mark_ms) AS mark_ms FROM ev GROUP BY partition_id),
watermarks AS (
    SELECT asked.place, if(count(mark_ms) = count(*), min(mark_ms), NULL) AS watermark_ms
    FROM (SELECT place, unnest((SELECT list(partition_id) FROM finals)) AS partition_id FROM ev) AS asked
    ASOF LEFT JOIN ev ON asked.partition_id = ev.partition_id AND asked.place > ev.place
    GROUP BY asked.place
),
judged AS (
    SELECT *, window_ms AS start_ms, window_ms + 10000 AS end_ms, coalesce(end_ms <= watermark_ms, false) AS dropped
    FROM ev JOIN watermarks USING (place)
)
SELECT user_id, {{bounds}}, sum(value) FILTER (NOT dropped) AS total,
    count(*) FILTER (NOT dropped) AS event_count, count(*) FILTER (dropped) AS dropped_events
FROM judged
WHERE end_ms <= (SELECT min(mark_ms) FROM finals)
GROUP BY ALL HAVING event_count > 0
