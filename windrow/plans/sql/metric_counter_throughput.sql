WITH texts AS (SELECT *, try(decode(payload)) AS text FROM metric_log),
picked AS MATERIALIZED (
    SELECT partition_id, msg_offset, arrived_at,
        list_filter(fields, lambda field: field.name = 'metric')[-1] AS metric,
        list_filter(fields, lambda field: field.name = 'count')[-1] AS counter
    FROM ({{json_fields}}) WHERE body = text
),
readings AS (
    SELECT *, try_cast(counter.text AS BIGINT) AS reading,
        reading - lag(reading) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS step
    FROM picked
    WHERE metric.text = 'TotalMessages' AND counter.kind = 'number' AND regexp_full_match(counter.text, '\d+')
        AND try_cast(counter.text AS BIGINT) IS NOT NULL
)
SELECT partition_id, date_trunc('hour', make_timestamp(epoch_us(arrived_at))) AS hour_start,
    count(*) AS reading_count, coalesce(sum(step) FILTER (step > 0), 0)::BIGINT AS increase,
    count(*) FILTER (step < 0) AS fallbacks, count(*) FILTER (step = 0) AS repeats,
    arg_max(reading, msg_offset) AS last_count
FROM readings GROUP BY ALL
