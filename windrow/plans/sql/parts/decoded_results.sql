-- Every record of the result log with its typed fields, and the reason if it is refused.
WITH texts AS (SELECT *, coalesce(try(decode(payload)), '') AS text FROM result_log),
picked AS (
    SELECT *,
        list_filter(fields, lambda field: field.name = 'key') AS keys,
        list_filter(fields, lambda field: field.name = 'value') AS amounts,
        list_filter(fields, lambda field: field.name = 'windowStart') AS starts,
        list_filter(fields, lambda field: field.name = 'windowEnd') AS ends,
        list_filter(fields, lambda field: field.name = 'windowType') AS kinds,
        [len(keys), len(amounts), len(starts), len(ends), len(kinds)] AS uses
    FROM ({{json_fields}})
)
SELECT topic, partition_id, msg_offset, arrived_at, text,
    kinds[1].text AS window_type, keys[1].text AS result_key,
    starts[1].micros AS start_us, ends[1].micros AS end_us, amounts[1].number AS total,
    CASE WHEN text = '' THEN 'empty'
         WHEN body IS DISTINCT FROM text THEN 'not_object'
         WHEN list_min(uses) = 0 THEN 'missing_field'
         WHEN (list_max(uses) = 1 AND keys[1].kind = 'string' AND kinds[1].kind = 'string'
               AND amounts[1].kind = 'number' AND isfinite(total)
               AND start_us BETWEEN -62135596800000000 AND 253402300799999999
               AND end_us BETWEEN -62135596800000000 AND 253402300799999999) IS NOT TRUE THEN 'bad_field'
    END AS reason
FROM picked
