WITH instants AS (
    SELECT customer_id, event_start_time, max(rate_plan_id) AS to_plan_id,
           lag(max(rate_plan_id)) OVER (PARTITION BY customer_id ORDER BY event_start_time) AS from_plan_id
    FROM usage_facts
    GROUP BY customer_id, event_start_time
)
SELECT strftime(event_start_time, '%Y-%m') AS event_month, from_plan_id, to_plan_id,
       count(*) AS move_count, count(DISTINCT customer_id) AS customer_count
FROM instants
WHERE from_plan_id <> to_plan_id
GROUP BY ALL
