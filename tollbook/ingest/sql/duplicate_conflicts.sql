SELECT customer_id, event_start_time, event_type, rate_plan_id, charge, count(*) AS copies,
       count(DISTINCT (billing_flag_one, billing_flag_two, duration, month)) AS variants,
       bool_or(row_id IS NULL) AS is_stored, min(duration) AS min_duration, max(duration) AS max_duration
FROM (FROM usage_facts UNION ALL BY NAME FROM ${complete_rows})
GROUP BY ALL
HAVING variants > 1
