WITH per_key AS (
    SELECT partition_id, msg_key, count(*) AS records, coalesce(sum(octet_length(payload)), 0) AS bytes,
        count(*) OVER (PARTITION BY msg_key) AS homes
    FROM event_log GROUP BY partition_id, msg_key
)
SELECT partition_id, sum(records)::BIGINT AS record_count, sum(bytes)::BIGINT AS payload_bytes,
    coalesce(sum(records) FILTER (msg_key IS NULL), 0)::BIGINT AS unkeyed_records,
    count(msg_key) AS key_count, count(msg_key) FILTER (homes > 1) AS shared_keys,
    first(msg_key ORDER BY records DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
    coalesce(max(records) FILTER (msg_key IS NOT NULL), 0) AS top_key_records,
    sum(records) / avg(sum(records)) OVER () AS load_ratio
FROM per_key GROUP BY partition_id
