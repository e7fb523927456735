WITH ev AS ({{replayed_archive}}),
delays AS (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 300, 3600]) AS delay_seconds)
SELECT delay_seconds, count(value) AS dropped_events, coalesce(sum(value), 0) AS dropped_value,
    count(value) / greatest((SELECT count(*) FROM ev), 1) AS dropped_share,
    count(DISTINCT (user_id, window_ms)) FILTER (value IS NOT NULL) AS affected_windows
FROM delays LEFT JOIN ev ON high_ms - window_ms - 10000 >= delay_seconds * 1000
GROUP BY delay_seconds
