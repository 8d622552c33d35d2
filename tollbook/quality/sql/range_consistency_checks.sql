SELECT batch_id, count(*) AS row_count,
       count(*) FILTER (duration < 0) AS negative_duration,
       count(*) FILTER (charge < 0) AS negative_charge,
       count(*) FILTER (event_start_time IS NULL) AS null_time,
       count(*) FILTER (event_start_time > received_at) AS after_receipt,
       count(*) FILTER (month IS NULL) AS null_label,
       count(*) FILTER (NOT regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])')) AS malformed_label,
       count(*) FILTER (regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])')
                        AND month <> strftime(event_start_time, '%Y-%m')) AS label_mismatch
FROM usage_staged
GROUP BY batch_id
