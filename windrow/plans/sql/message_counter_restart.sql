SELECT run_day, 'TotalMessages' AS metric, count(*) AS new_messages,
    (sum(count(*)) OVER (ORDER BY run_day))::BIGINT AS message_count
FROM (SELECT make_timestamp(epoch_us(arrived_at))::DATE AS run_day FROM action_log)
GROUP BY run_day
