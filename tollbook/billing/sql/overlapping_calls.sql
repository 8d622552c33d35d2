SELECT customer_id, event_start_time, event_type, rate_plan_id, charge,
       event_start_time + to_seconds(ceil(duration)) AS call_end, max(call_end) OVER earlier AS busy_until,
       (epoch_us(least(call_end, busy_until)) - epoch_us(event_start_time)) / 1e6 AS overlap_seconds
FROM usage_facts
WHERE event_type = 'VOICE' AND charge >= 0 AND isfinite(duration) AND duration > 0 AND duration <= 604800
WINDOW earlier AS (PARTITION BY customer_id ORDER BY event_start_time, rate_plan_id, charge
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY event_start_time < busy_until
