WITH arrivals AS (
    SELECT customer_id, strftime(event_start_time, '%Y-%m') AS event_month, batch_id, row_id,
           sum(charge) OVER (PARTITION BY customer_id, event_month ORDER BY batch_id, row_id) AS running_charge
    FROM ${staged_events}
)
SELECT customer_id, event_month, row_id, running_charge, spend_limit
FROM arrivals JOIN subscribers USING (customer_id)
WHERE running_charge > spend_limit
QUALIFY row_number() OVER (PARTITION BY customer_id, event_month ORDER BY batch_id, row_id) = 1
