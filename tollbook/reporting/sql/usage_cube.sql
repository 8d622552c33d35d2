SELECT grouping(month, event_type, rate_plan_id)::INTEGER AS rolled_up, month, event_type AS service_type, rate_plan_id,
       count(*) AS event_count, count(DISTINCT customer_id) AS customer_count,
       sum(duration) AS total_duration, sum(charge) AS total_charge
FROM usage_facts
GROUP BY CUBE (month, event_type, rate_plan_id)
HAVING count(*) > 0
