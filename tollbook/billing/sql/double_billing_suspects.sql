SELECT customer_id, event_start_time, event_type, rate_plan_id, charge,
       lag(event_start_time) OVER alike AS previous_time,
       epoch_us(event_start_time) - epoch_us(previous_time) AS gap_micros
FROM usage_facts
WHERE charge > 0
WINDOW alike AS (PARTITION BY customer_id, event_type, rate_plan_id, charge ORDER BY event_start_time)
QUALIFY gap_micros <= 2000000
