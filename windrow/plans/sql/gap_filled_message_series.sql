WITH counts AS (SELECT epoch_us(arrived_at) // 10000000 AS slot, count(*) AS records FROM action_log GROUP BY slot),
series AS (
    SELECT slot, coalesce(records, 0) AS event_count
    FROM (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM counts) LEFT JOIN counts USING (slot)
)
SELECT make_timestamp(slot * 10000000) AS window_start, event_count,
    (sum(event_count) OVER (ORDER BY slot))::BIGINT AS running_count,
    avg(event_count) OVER (ORDER BY slot ROWS 5 PRECEDING) AS minute_mean,
    slot - max(slot) FILTER (event_count > 0) OVER (ORDER BY slot) AS silent_windows
FROM series
