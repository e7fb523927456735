WITH trails AS (
    SELECT make_timestamp_ms(min(ms))::DATE AS session_day,
        string_agg(list_position(['view', 'add_to_cart', 'checkout', 'pay'], action)::VARCHAR, '' ORDER BY place)
            AS stages
    FROM ({{session_actions}}) GROUP BY user_id, session
)
SELECT session_day, count(*) AS session_count,
    count(*) FILTER (stages LIKE '%1%') AS viewed,
    count(*) FILTER (stages LIKE '%1%2%') AS carted,
    count(*) FILTER (stages LIKE '%1%2%3%') AS checked_out,
    count(*) FILTER (stages LIKE '%1%2%3%4%') AS paid
FROM trails GROUP BY session_day
