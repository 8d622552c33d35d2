SELECT batch_id, count(*) AS row_count,
       count(*) - count(customer_id) AS null_customer_id,
       count(*) - count(event_start_time) AS null_time,
       count(*) - count(event_type) AS null_event_type,
       count(*) - count(rate_plan_id) AS null_rate_plan_id,
       count(*) - count(charge) AS null_charge,
       count(*) - count(${event_key}) AS rows_incomplete,
       rows_incomplete = 0 AS loadable
FROM usage_staged
GROUP BY batch_id
