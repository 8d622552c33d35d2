SELECT *, strftime(event_start_time, '%Y-%m') AS event_month
FROM usage_facts
