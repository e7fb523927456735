SELECT partition_id, msg_offset, user_id, action FROM ({{actions}})
