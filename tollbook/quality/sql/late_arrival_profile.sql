SELECT batch_id,
       count(*) FILTER (delay IS NULL) AS no_time,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 86400e6) AS within_day,
       count(*) FILTER (delay > 86400e6 AND delay <= 7 * 86400e6) AS within_week,
       count(*) FILTER (delay > 7 * 86400e6 AND delay <= 30 * 86400e6) AS within_month,
       count(*) FILTER (delay > 30 * 86400e6) AS older,
       max(delay) / 1e6 AS max_delay_seconds,
       count(DISTINCT strftime(event_start_time, '%Y-%m')) AS months_touched
FROM (SELECT *, epoch_us(received_at) - epoch_us(event_start_time) AS delay FROM usage_staged)
GROUP BY batch_id
