WITH promises(topic, promised_type, shortest_us, longest_us, alignment_us) AS (
    VALUES ('tumbling_window_out', 'Tumbling', 10000000, 10000000, 10000000),
           ('sliding_window_out', 'Sliding', 10000000, 10000000, 5000000),
           ('session_window_out', 'Session', 30000000, NULL, 1)
),
checked AS (
    SELECT topic, partition_id, msg_offset,
        unnest([if(window_type != promised_type, 'wrong_type', NULL),
                if(end_us - start_us < shortest_us OR end_us - start_us > longest_us, 'wrong_length', NULL),
                if(start_us % alignment_us != 0, 'misaligned', NULL)]) AS violation,
        result_key
    FROM ({{valid_results}}) JOIN promises USING (topic)
)
SELECT DISTINCT * FROM checked WHERE violation IS NOT NULL
