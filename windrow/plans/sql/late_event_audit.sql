WITH marked AS (
    SELECT *, high_ms - 2000 AS mark_ms, ms - (ms % 5000 + 5000) % 5000 AS slide_ms FROM ({{replayed_archive}})
)
SELECT record_id, user_id, make_timestamp_ms(mark_ms) AS watermark_at, mark_ms - ms AS behind_ms,
    window_ms + 10000 <= mark_ms AS tumbling_dropped,
    (slide_ms + 5000 <= mark_ms)::INTEGER + (slide_ms + 10000 <= mark_ms)::INTEGER AS sliding_dropped
FROM marked WHERE ms < mark_ms
