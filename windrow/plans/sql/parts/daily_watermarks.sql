-- For each day of arrivals in `ev`, the watermark before and after its run.
SELECT arrival_day, row_number() OVER days AS run,
    max(max(ms)) OVER days - 2000 AS after_ms,
    max(max(ms)) OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS before_ms
FROM ev GROUP BY arrival_day
WINDOW days AS (ORDER BY arrival_day)
