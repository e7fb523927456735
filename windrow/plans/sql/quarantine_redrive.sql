WITH decoded AS MATERIALIZED ({{decoded_events}}),
texts AS (SELECT partition_id, msg_offset, try(decode(payload)) AS text FROM decoded WHERE reason IS NOT NULL),
picked AS (
    SELECT partition_id, msg_offset,
        list_filter(fields, lambda field: field.name = 'id')[-1] AS id,
        list_filter(fields, lambda field: field.name = 'timestamp')[-1] AS stamp,
        list_filter(fields, lambda field: field.name = 'value')[-1] AS amount
    FROM ({{json_fields}})
),
repaired AS (
    SELECT *,
        if(regexp_full_match(stamp.text, '\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?'),
           epoch_us(try_cast(regexp_replace(upper(stamp.text), '(\.\d{6})\d+', '\1') AS TIMESTAMP)),
           stamp.micros) AS us,
        (id.kind IN ('string', 'number', 'boolean') AND us BETWEEN -62135596800000000 AND 253402300799999999
            AND (coalesce(amount.kind, 'null') = 'null' OR isfinite(amount.number))) IS TRUE AS recovered
    FROM picked
)
SELECT partition_id, msg_offset, recovered, if(recovered, id.text, NULL) AS user_id,
    make_timestamp(if(recovered, us, NULL)) AS event_time,
    if(recovered, coalesce(amount.number, 0), NULL) AS event_value
FROM repaired
