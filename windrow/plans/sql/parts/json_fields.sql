-- The rows of `texts` with `body`, the JSON object that starts `text`, and `fields`, its members in order.
WITH bodies AS (
    SELECT *, nullif(regexp_extract(
        text, '^\s*\{(?:' || {{member_pattern}} || '(?:,' || {{member_pattern}} || ')*|\s*)\}\s*'), '') AS body
    FROM texts
),
members AS (
    SELECT *, list_transform(
        list_zip(regexp_extract_all(body, {{member_pattern}}, 1), regexp_extract_all(body, {{member_pattern}}, 2)),
        lambda pair: {
            'name': pair[1] ->> '$',
            'text': if(pair[2] LIKE '"%', pair[2] ->> '$', pair[2]),
            'kind': CASE left(pair[2], 1)
                WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
                WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END
        }) AS fields
    FROM bodies
)
SELECT * REPLACE (list_transform(fields, lambda field: struct_insert(field,
    number := if(regexp_full_match(field.text, {{number_pattern}}), try_cast(field.text AS DOUBLE), NULL),
    micros := CASE
        WHEN field.kind = 'number' THEN try(floor(field.text::DECIMAL(30, 18) * 1000000::DECIMAL(7, 0))::BIGINT)
        WHEN regexp_full_match(field.text, '\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)')
            THEN epoch_us(try_cast(regexp_replace(upper(field.text), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ))
    END)) AS fields)
FROM members
