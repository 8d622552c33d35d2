SELECT row_id, batch_id, customer_id, event_start_time, event_type, rate_plan_id,
       billing_flag_one, billing_flag_two, duration, charge, month, count(*) OVER event AS copies
FROM ${complete_rows}
WINDOW event AS (PARTITION BY batch_id, customer_id, event_start_time, event_type, rate_plan_id, charge)
QUALIFY row_id = min(row_id) OVER event
