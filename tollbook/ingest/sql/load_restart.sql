WITH loaded AS (
    SELECT *, ${event_key} AS event_uuid
    FROM usage_staged
    WHERE batch_id IN (SELECT batch_id FROM ${required_field_check} WHERE loadable)
    QUALIFY row_number() OVER (PARTITION BY event_uuid ORDER BY batch_id, row_id) = 1
)
SELECT strftime(event_start_time, '%Y-%m') AS event_month, count(*) AS event_count,
       count(DISTINCT event_uuid) AS key_count, sum(duration) AS total_duration, sum(charge) AS total_charge
FROM loaded
GROUP BY ALL
