SELECT file_id, line_no, customer_id, event_start_time, event_type, rate_plan_id,
       billing_flag_one, billing_flag_two, duration, charge, month
FROM ${judged_lines}
WHERE reason IS NULL OR reason = 'missing_key'
