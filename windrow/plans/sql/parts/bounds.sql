make_timestamp_ms(start_ms) AS window_start, make_timestamp_ms(end_ms) AS window_end
