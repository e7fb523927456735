SELECT result_key, make_timestamp(start_us) AS window_start,
    max(total) FILTER (window_type = 'Tumbling') AS tumbling_total,
    max(total) FILTER (window_type = 'Sliding') AS sliding_total,
    CASE WHEN tumbling_total IS NULL THEN 'no_tumbling' WHEN sliding_total IS NULL THEN 'no_sliding'
         WHEN abs(tumbling_total - sliding_total) <= 0.000001 THEN 'agree' ELSE 'differ' END AS verdict
FROM ({{latest_results}})
WHERE window_type IN ('Tumbling', 'Sliding') AND end_us - start_us = 10000000 AND start_us % 10000000 = 0
GROUP BY result_key, start_us
