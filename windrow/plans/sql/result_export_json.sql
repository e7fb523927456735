WITH ev AS ({{archive}})
SELECT window_type, user_id,
    replace(strftime(make_timestamp_ms(start_ms), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000', '') AS start_iso,
    replace(strftime(make_timestamp_ms(end_ms), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000', '') AS end_iso,
    (start_ms * 0.001000000)::VARCHAR AS start_epoch,
    (end_ms * 0.001000000)::VARCHAR AS end_epoch,
    total
FROM ({{all_sums}})
