WITH ev AS ({{finite_archive}})
SELECT {{bounds}},
    (row_number() OVER (PARTITION BY start_ms ORDER BY round(total, 6) DESC, user_id))::INTEGER AS place,
    user_id, total, count(*) OVER (PARTITION BY start_ms) AS user_count
FROM ({{sliding_sums}})
QUALIFY place <= 3
