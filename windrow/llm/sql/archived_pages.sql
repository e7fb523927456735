WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    -- Every five hexadecimal digits make four of base 32.
    array_to_string(list_transform(range(32), lambda digit: substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + ((('0x' || substr(hex, 1 + digit // 4 * 5, 5))::BIGINT >> (15 - digit % 4 * 5)) & 31), 1)), '')
        AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
