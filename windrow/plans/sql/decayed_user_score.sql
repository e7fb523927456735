WITH RECURSIVE ev AS ({{finite_archive}}),
sums AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_ms) AS place FROM ({{tumbling_sums}})
),
scores AS (
    SELECT user_id, place, start_ms, total, total AS score FROM sums WHERE place = 1
    UNION ALL
    SELECT user_id, place, start_ms, total, total + if(abs(carried) < 1e-12, 0, carried)
    FROM (
        SELECT sums.*, score * pow(0.5, (sums.start_ms - scores.start_ms) / 60000) AS carried
        FROM scores JOIN sums ON sums.user_id = scores.user_id AND sums.place = scores.place + 1
    )
)
SELECT user_id, make_timestamp_ms(start_ms) AS window_start, total, score FROM scores
