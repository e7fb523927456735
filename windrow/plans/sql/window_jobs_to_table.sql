WITH ev AS ({{valid_events}})
SELECT window_type, make_timestamp_ms(start_ms)::DATE AS window_date, count(*) AS window_count,
    count(DISTINCT user_id) AS user_count, sum(sums.total) AS total, max(sums.total) AS largest_total
FROM ({{all_sums}}) AS sums
WHERE {{has_closed}}
GROUP BY ALL
