WITH marked AS (
    SELECT *, coalesce(max(place) FILTER (action = 'pay') OVER (PARTITION BY user_id, session), 0) AS paid_until
    FROM ({{session_actions}})
)
SELECT user_id, make_timestamp_ms(min(ms)) AS window_start, make_timestamp_ms(max(ms) + 30000) AS window_end,
    count(*) FILTER (action = 'add_to_cart' AND place > paid_until) AS unpaid_adds,
    arg_max(action, place) AS last_action
FROM marked GROUP BY user_id, session HAVING unpaid_adds > 0
