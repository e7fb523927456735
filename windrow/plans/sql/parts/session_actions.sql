-- The actions of known users, with their place among the user's actions and their session.
WITH ev AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ms, partition_id, msg_offset) AS place
    FROM ({{actions}}) WHERE user_id != 'unknown'
)
SELECT * FROM ({{with_sessions}})
