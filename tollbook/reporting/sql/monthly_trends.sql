SELECT month, event_type AS service_type, count(*) AS event_count, count(DISTINCT customer_id) AS customer_count,
       sum(duration) AS total_duration, sum(charge) AS total_charge
FROM usage_facts
GROUP BY ALL
ORDER BY month NULLS LAST, service_type
