WITH plans AS (
    SELECT customer_id, event_start_time AS seen_at, max(rate_plan_id) AS plan FROM usage_facts GROUP BY ALL
)
SELECT row_id, s.customer_id, event_start_time, plan AS proposed_plan_id, seen_at AS plan_seen_at
FROM usage_staged s ASOF LEFT JOIN plans p ON p.customer_id = s.customer_id AND event_start_time >= seen_at
WHERE rate_plan_id IS NULL AND s.customer_id IS NOT NULL AND event_start_time IS NOT NULL
