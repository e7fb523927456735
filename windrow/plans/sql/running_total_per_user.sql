SELECT record_id, user_id, count(*) OVER in_order AS running_count, sum(value) OVER in_order AS running_total,
    sum(value) OVER (PARTITION BY user_id ORDER BY ms RANGE 9999 PRECEDING) AS trailing_total
FROM ({{finite_archive}})
WINDOW in_order AS (PARTITION BY user_id ORDER BY ms, record_id)
