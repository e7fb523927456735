-- The windows of `placed` that daily runs close when the watermark follows the newest event.
WITH runs AS ({{daily_watermarks}})
SELECT * FROM ({{sums_closed_by_runs}})
