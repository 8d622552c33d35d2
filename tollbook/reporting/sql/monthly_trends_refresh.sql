WITH added AS (
    FROM ${staged_events} ANTI JOIN usage_facts USING (customer_id, event_start_time, event_type, rate_plan_id, charge)
)
SELECT month, event_type AS service_type, count(*) AS event_count, count(DISTINCT customer_id) AS customer_count,
       sum(duration) AS total_duration, sum(charge) AS total_charge, count(row_id) AS events_added
FROM (FROM usage_facts UNION ALL BY NAME FROM added)
GROUP BY ALL
