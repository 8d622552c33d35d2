SELECT ${event_key} AS event_uuid, customer_id, event_start_time, event_type, rate_plan_id,
       billing_flag_one, billing_flag_two, duration, charge, month
FROM (FROM usage_facts UNION ALL BY NAME FROM ${complete_rows})
QUALIFY row_number() OVER (PARTITION BY event_uuid ORDER BY batch_id NULLS FIRST, row_id) = 1
