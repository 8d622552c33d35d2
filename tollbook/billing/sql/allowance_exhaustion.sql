WITH calls AS (
    SELECT customer_id, rate_plan_id, strftime(event_start_time, '%Y-%m') AS event_month, event_start_time,
           sum(ceil(duration)::BIGINT) OVER (
               PARTITION BY customer_id, rate_plan_id, event_month ORDER BY event_start_time)::BIGINT AS used
    FROM usage_facts
    WHERE event_type = 'VOICE' AND charge >= 0 AND isfinite(duration) AND duration BETWEEN 0 AND 1e9
)
SELECT customer_id, rate_plan_id, event_month, max(used) AS used_seconds,
       max(used - voice_allowance) AS excess_seconds, min(event_start_time) AS exceeded_at
FROM calls JOIN rate_plans USING (rate_plan_id)
WHERE used > voice_allowance
GROUP BY ALL
