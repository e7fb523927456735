-- The sums over `ev` in all three kinds of window.
({{tumbling_sums}}) UNION ALL ({{sliding_sums}}) UNION ALL ({{session_sums}})
