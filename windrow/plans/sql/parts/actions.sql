-- Every record of the action log with its user and action.
SELECT partition_id, msg_offset, ms, user_id, action FROM ({{audited_actions}})
