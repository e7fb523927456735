WITH texts AS MATERIALIZED (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, strlen(coalesce(text, '')) AS n_bytes FROM documents
),
windows AS MATERIALIZED (
    SELECT doc_id, start, bytes[start + 1 : start + 100] AS passage
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 99)) AS start FROM texts)
),
repeated AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
),
-- What is kept before each repeated window, and before the end of each text.
gaps AS (
    SELECT doc_id, start, is_end, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS covered_until
    FROM (SELECT doc_id, start, false AS is_end FROM repeated UNION ALL SELECT doc_id, n_bytes, true FROM texts)
),
kept AS (
    SELECT doc_id, n_bytes, count(*) FILTER (NOT is_end) AS n_spans,
        unhex(string_agg(hex(bytes[coalesce(covered_until, 0) + 1 : start]), '' ORDER BY start)) AS bytes
    FROM gaps JOIN texts USING (doc_id)
    WHERE is_end OR (start > covered_until) IS NOT FALSE
    GROUP BY doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(bytes) AS n_removed, n_spans, sha256(bytes) AS kept_sha256 FROM kept
