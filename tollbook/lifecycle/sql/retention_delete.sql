SELECT *
FROM usage_facts
WHERE event_start_time >= TIMESTAMPTZ '2024-02-29 12:00:00+00'
