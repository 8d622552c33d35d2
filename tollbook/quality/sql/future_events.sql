SELECT count(*) AS future_date_count
FROM usage_facts
WHERE event_start_time > TIMESTAMPTZ '2024-08-31 12:00:00+00'
