WITH decoded AS ({{decoded_events}}),
first_ends AS (
    SELECT partition_id, max(msg_offset) AS skipped_until FROM decoded
    WHERE arrival_day = (SELECT min(arrival_day) FROM decoded) GROUP BY partition_id
)
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS records_read,
    count(*) FILTER (reason IS NULL) AS event_count, coalesce(sum(value) FILTER (reason IS NULL), 0) AS total
FROM decoded LEFT JOIN first_ends USING (partition_id)
WHERE skipped_until IS NULL OR msg_offset > skipped_until
GROUP BY partition_id
