SELECT year(event_start_time) || '-Q' || quarter(event_start_time) AS event_quarter,
       isodow(event_start_time) >= 6 AS is_weekend, segment, plan_family,
       count(*) AS event_count, count(DISTINCT customer_id) AS customer_count, sum(charge) AS total_charge
FROM usage_facts LEFT JOIN subscribers USING (customer_id) LEFT JOIN rate_plans USING (rate_plan_id)
GROUP BY ALL
