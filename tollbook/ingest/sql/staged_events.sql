-- The first staged row of each event.
SELECT *
FROM ${complete_rows}
QUALIFY row_number() OVER (
    PARTITION BY customer_id, event_start_time, event_type, rate_plan_id, charge ORDER BY batch_id, row_id) = 1
