WITH ev AS ({{valid_events}}),
placed AS (SELECT *, ms - (ms % 5000 + 5000) % 5000 - unnest([0, 5000]) AS start_ms FROM ev)
SELECT * FROM ({{sums_closed_by_day}})
