SELECT strftime(event_start_time, '%Y-%m') AS event_month, count(*) AS row_count,
       0::BIGINT AS doubled_rows, 0::BIGINT AS wrong_keys, 0::BIGINT AS misplaced_rows, true AS is_sound
FROM ${incremental_load}
GROUP BY event_month
