SELECT ${event_key} AS event_uuid, customer_id, event_start_time, event_type, rate_plan_id,
       billing_flag_one, billing_flag_two, duration, charge, month
FROM ${accepted_lines}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_uuid ORDER BY file_id, line_no) = 1
