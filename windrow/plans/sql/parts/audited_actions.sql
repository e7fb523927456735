-- Every record of the action log with its user and action, and the reason if one of them fell back.
-- DuckDB repairs each bad byte as '?'.
WITH texts AS (
    SELECT *, coalesce(try(decode(payload)), replace(decode(payload, 'replace'), '?', chr(65533)), '') AS text
    FROM action_log
),
picked AS MATERIALIZED (
    SELECT topic, partition_id, msg_offset, epoch_us(arrived_at) // 1000 AS ms, text AS payload_text, body,
        list_filter(fields, lambda field: field.name = 'userId')[-1] AS who,
        list_filter(fields, lambda field: field.name = 'action')[-1] AS what
    FROM ({{json_fields}})
)
SELECT topic, partition_id, msg_offset, ms, payload_text,
    if(who.kind IN ('object', 'array'), '', coalesce(who.text, 'unknown')) AS user_id,
    if(what.kind IN ('object', 'array'), '', coalesce(what.text, 'unknown')) AS action,
    CASE WHEN regexp_full_match(payload_text, '[ \t\r\n]*') THEN 'empty'
         WHEN body IS NULL AND json_valid(payload_text) AND NOT regexp_matches(payload_text, '^\s*\{') THEN 'other_json'
         WHEN body IS NULL THEN 'unparseable'
         WHEN who IS NULL AND what IS NULL THEN 'no_fields'
         WHEN who IS NULL THEN 'no_user'
         WHEN what IS NULL THEN 'no_action'
    END AS reason
FROM picked
