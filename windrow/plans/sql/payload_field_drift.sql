WITH texts AS (
    SELECT topic, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, try(decode(payload)) AS text
    FROM (SELECT * FROM event_log UNION ALL SELECT * FROM action_log)
),
objects AS (
    SELECT *, row_number() OVER () AS record, count(*) OVER (PARTITION BY topic, arrival_day) AS day_records
    FROM ({{json_fields}}) WHERE body IS NOT NULL
),
typed AS (
    SELECT topic, arrival_day, day_records, field.name AS field_name, arg_max(field.kind, place) AS json_type
    FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM objects)
    GROUP BY topic, arrival_day, day_records, record, field.name
)
SELECT topic, arrival_day, field_name, json_type, count(*) AS record_count, count(*) / day_records AS share,
    min(arrival_day) OVER (PARTITION BY topic, field_name, json_type) AS first_day
FROM typed GROUP BY topic, arrival_day, field_name, json_type, day_records
