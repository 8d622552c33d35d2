SELECT count(*) - count(customer_id) AS missing_customer_id, count(*) - count(event_start_time) AS missing_time,
       count(*) - count(event_type) AS missing_event_type, count(*) AS total_rows_checked
FROM usage_staged
WHERE event_start_time >= TIMESTAMPTZ '2024-08-31 12:00:00+00' - INTERVAL 24 HOUR
  AND event_start_time < TIMESTAMPTZ '2024-08-31 12:00:00+00'
