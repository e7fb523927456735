WITH ev AS ({{valid_events}}),
placed AS (SELECT *, ms - (ms % 10000 + 10000) % 10000 AS start_ms FROM ev),
published AS (SELECT user_id, window_start, window_end, total AS published_total FROM ({{sums_closed_by_day}})),
recomputed AS (SELECT user_id, {{bounds}}, total AS recomputed_total FROM ({{tumbling_sums}}))
SELECT user_id, window_start, window_end, published_total, recomputed_total,
    CASE WHEN recomputed_total IS NULL THEN 'unexpected'
         WHEN abs(published_total - recomputed_total) <= 1e-6 THEN 'agree'
         WHEN published_total IS NOT NULL THEN 'differ'
         WHEN window_end <= (SELECT max(window_end) FROM published) THEN 'missing'
         ELSE 'pending' END AS verdict
FROM published FULL JOIN recomputed USING (user_id, window_start, window_end)
