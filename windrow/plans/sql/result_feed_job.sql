WITH shown AS (
    SELECT *, reason IS NULL AS accepted,
        list_transform([start_us, end_us], lambda us: regexp_replace(
            strftime(make_timestamp(us), '%Y-%m-%d %H:%M:%S.%f'), '\.000000$|000$', '') || ' UTC') AS bounds
    FROM ({{decoded_results}})
    WHERE topic IN ('tumbling_window_out', 'sliding_window_out', 'session_window_out')
)
SELECT topic, partition_id, msg_offset, accepted,
    if(accepted, window_type, NULL) AS window_type,
    if(accepted, result_key, NULL) AS result_key,
    if(accepted, printf('%.2f', total), NULL) AS value_text,
    if(accepted, bounds[1] || ' -> ' || bounds[2], NULL) AS window_text
FROM shown
