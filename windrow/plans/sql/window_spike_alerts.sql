WITH ev AS ({{finite_archive}})
SELECT user_id, make_timestamp_ms(start_ms) AS window_start, total,
    avg(total) OVER baseline AS baseline_mean, stddev_samp(total) OVER baseline AS baseline_sd,
    (total - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM ({{tumbling_sums}})
WINDOW baseline AS (PARTITION BY user_id ORDER BY start_ms ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 20 AND baseline_sd > 0.001 AND z_score > 3
