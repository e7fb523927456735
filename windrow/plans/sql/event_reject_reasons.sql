WITH decoded AS MATERIALIZED ({{decoded_events}})
SELECT partition_id, msg_offset, reason, coalesce(octet_length(payload), 0) AS payload_bytes
FROM decoded WHERE reason IS NOT NULL
