SELECT dimension, missing_id, count(*) AS event_count, sum(charge) AS total_charge,
       min(event_start_time) AS first_seen, max(event_start_time) AS last_seen
FROM (SELECT 'customer' AS dimension, customer_id AS missing_id, *
      FROM usage_facts ANTI JOIN subscribers USING (customer_id)
      UNION ALL
      SELECT 'rate_plan', rate_plan_id, * FROM usage_facts ANTI JOIN rate_plans USING (rate_plan_id))
GROUP BY ALL
