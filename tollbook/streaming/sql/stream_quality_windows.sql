SELECT date_trunc('hour', event_start_time) + to_hours(ahead) AS window_end, count(*) AS total_rows_checked,
       count(*) - count(customer_id) AS missing_customer_id, count(*) - count(event_type) AS missing_event_type,
       missing_customer_id + missing_event_type > 0 AS has_issue
FROM usage_staged, generate_series(1, 24) AS hours(ahead)
WHERE event_start_time IS NOT NULL
GROUP BY window_end
