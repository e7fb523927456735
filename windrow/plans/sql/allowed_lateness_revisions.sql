WITH ev AS (SELECT *, coalesce(high_ms - 2000 - (window_ms + 10000), -1) AS overrun FROM ({{replayed_archive}})),
on_time AS (SELECT user_id, window_ms, sum(value) AS total FROM ev WHERE overrun < 0 GROUP BY ALL)
SELECT user_id, make_timestamp_ms(window_ms) AS window_start, 0 AS revision, total, NULL AS record_id
FROM on_time
UNION ALL
SELECT user_id, make_timestamp_ms(window_ms), row_number() OVER arrival,
    coalesce(total, 0) + sum(value) OVER arrival, record_id
FROM ev LEFT JOIN on_time USING (user_id, window_ms)
WHERE overrun >= 0 AND overrun < 60000
WINDOW arrival AS (PARTITION BY user_id, window_ms ORDER BY arrived_ms, record_id)
