WITH marked AS (
    SELECT *, min(msg_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_id) AS first_bad_offset
    FROM ({{decoded_events}})
)
SELECT partition_id, first_bad_offset,
    count(*) FILTER (first_bad_offset IS NULL OR msg_offset < first_bad_offset) AS clean_records,
    count(*) FILTER (msg_offset >= first_bad_offset) AS blocked_records,
    count(reason) AS bad_records,
    count(first_bad_offset) OVER () > 0 AS load_failed
FROM marked GROUP BY partition_id, first_bad_offset
