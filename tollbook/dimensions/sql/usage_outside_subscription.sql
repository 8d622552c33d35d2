SELECT f.customer_id,
       CASE WHEN change_id IS NULL AND s.customer_id IS NULL THEN 'unknown'
            WHEN is_deleted THEN 'deleted'
            WHEN event_start_time::DATE < activated_on THEN 'not_activated'
       END AS reason,
       count(*) AS event_count, sum(charge) AS total_charge,
       min(event_start_time)::DATE AS first_date, max(event_start_time)::DATE AS last_date
FROM usage_facts f
ASOF LEFT JOIN ${effective_changes} c ON c.customer_id = f.customer_id AND f.event_start_time >= c.changed_at
LEFT JOIN subscribers s ON s.customer_id = f.customer_id
WHERE reason IS NOT NULL
GROUP BY ALL
