SELECT strftime(event_start_time, '%Y-%m') AS event_month,
       CASE WHEN change_id IS NULL THEN s.segment WHEN NOT is_deleted THEN c.segment END AS segment,
       CASE WHEN change_id IS NULL THEN s.area WHEN NOT is_deleted THEN c.area END AS area,
       count(*) AS event_count, count(DISTINCT f.customer_id) AS customer_count, sum(charge) AS total_charge
FROM usage_facts f
ASOF LEFT JOIN ${effective_changes} c ON c.customer_id = f.customer_id AND f.event_start_time >= c.changed_at
LEFT JOIN subscribers s ON s.customer_id = f.customer_id
GROUP BY ALL
