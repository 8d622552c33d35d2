-- The staged rows that have all five identifying values.
SELECT *
FROM usage_staged
WHERE customer_id IS NOT NULL AND event_start_time IS NOT NULL AND event_type IS NOT NULL
  AND rate_plan_id IS NOT NULL AND charge IS NOT NULL
