-- For each day, the watermark before and after its run, if it waits for the partitions in `marks`.
SELECT arrival_day,
    max(slowest_ms) OVER days AS after_ms,
    max(slowest_ms) OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ms
FROM (SELECT arrival_day, if(count(mark_ms) = count(*), min(mark_ms), NULL) AS slowest_ms FROM marks GROUP BY ALL)
WINDOW days AS (ORDER BY arrival_day)
