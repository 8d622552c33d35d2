WITH withdrawn AS (
    SELECT batch_id FROM usage_staged GROUP BY ALL HAVING max(event_start_time) > max(received_at)
), removed AS (
    SELECT ${event_key} AS event_uuid, batch_id AS withdrawn_batch_id
    FROM ${staged_events}
    SEMI JOIN withdrawn USING (batch_id)
    ANTI JOIN usage_facts USING (customer_id, event_start_time, event_type, rate_plan_id, charge)
), remaining AS (
    SELECT ${event_key} AS event_uuid, *
    FROM ${complete_rows} ANTI JOIN withdrawn USING (batch_id)
    QUALIFY row_number() OVER (PARTITION BY event_uuid ORDER BY batch_id, row_id) = 1
)
SELECT event_uuid, withdrawn_batch_id, batch_id AS restored_batch_id,
       billing_flag_one, billing_flag_two, duration, month
FROM removed LEFT JOIN remaining USING (event_uuid)
