SELECT r.customer_id, r.event_start_time, r.event_type, r.rate_plan_id, r.charge,
       count(c.charge) AS candidate_count, max(c.event_start_time) AS original_time
FROM usage_facts r
LEFT JOIN usage_facts c
  ON c.customer_id = r.customer_id AND c.event_type = r.event_type AND c.rate_plan_id = r.rate_plan_id
 AND c.charge = -r.charge AND c.event_start_time BETWEEN r.event_start_time - INTERVAL 720 HOUR AND r.event_start_time
WHERE r.charge < 0
GROUP BY ALL
