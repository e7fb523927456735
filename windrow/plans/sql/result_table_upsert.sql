SELECT window_type, result_key, make_timestamp(start_us) AS window_start, make_timestamp(end_us) AS window_end,
    total, make_timestamp(epoch_us(arrived_at)) AS updated_at
FROM ({{latest_results}})
