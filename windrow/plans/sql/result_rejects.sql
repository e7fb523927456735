WITH decoded AS MATERIALIZED ({{decoded_results}})
SELECT topic, partition_id, msg_offset, reason, text AS payload_text
FROM decoded WHERE reason IS NOT NULL
