SELECT event_type AS service_type, rate_plan_id, count(*) AS event_count, sum(duration) AS total_duration,
       sum(charge) AS total_charge, count(DISTINCT customer_id) AS customer_count
FROM usage_facts
GROUP BY ALL
ORDER BY service_type, rate_plan_id
