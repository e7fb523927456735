-- The last delivery of each result.
SELECT * FROM ({{valid_results}})
QUALIFY row_number() OVER (
    PARTITION BY window_type, result_key, start_us, end_us
    ORDER BY arrived_at DESC, topic DESC, partition_id DESC, msg_offset DESC) = 1
