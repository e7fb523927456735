SELECT partition_id, msg_offset, reason, payload_text, user_id, action
FROM ({{audited_actions}})
WHERE reason IS NOT NULL
