-- Every record of the event log with its typed fields, and the reason if it is refused.
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM event_log),
picked AS (
    SELECT *,
        list_filter(fields, lambda field: field.name = 'id')[-1] AS id,
        list_filter(fields, lambda field: field.name = 'timestamp')[-1] AS stamp,
        list_filter(fields, lambda field: field.name = 'value')[-1] AS amount
    FROM ({{json_fields}})
)
SELECT partition_id, msg_offset, arrived_at, payload,
    make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
    id.text AS user_id,
    stamp.micros AS us,
    (stamp.micros - (stamp.micros % 1000 + 1000) % 1000) // 1000 AS ms,
    coalesce(amount.number, 0) AS value,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
         WHEN picked.text IS NULL THEN 'bad_utf8'
         WHEN body IS NULL THEN 'not_object'
         WHEN len(list_filter(fields, lambda field: field.name NOT IN ('id', 'timestamp', 'value'))) > 0
             THEN 'unknown_field'
         WHEN coalesce(id.kind, 'null') IN ('null', 'object', 'array') THEN 'bad_id'
         WHEN (stamp.micros BETWEEN -62135596800000000 AND 253402300799999999) IS NOT TRUE THEN 'bad_timestamp'
         WHEN amount.kind != 'null' AND isfinite(amount.number) IS NOT TRUE THEN 'bad_value'
    END AS reason
FROM picked
