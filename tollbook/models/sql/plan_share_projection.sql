WITH RECURSIVE monthly AS (
    SELECT customer_id, date_trunc('month', event_start_time) AS month_start,
           last(rate_plan_id ORDER BY event_start_time, rate_plan_id) AS plan
    FROM usage_facts
    WHERE event_start_time < TIMESTAMPTZ '2024-08-01 00:00:00+00'
    GROUP BY ALL
), observed AS (
    SELECT a.plan, b.plan AS next_plan, count(*) / sum(count(*)) OVER (PARTITION BY a.plan) AS chance
    FROM monthly a JOIN monthly b ON b.customer_id = a.customer_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
    GROUP BY a.plan, b.plan
), chances AS (
    FROM observed
    UNION ALL SELECT DISTINCT plan, plan, if(plan IN (SELECT plan FROM observed), 0, 1) FROM monthly
), projection AS (
    SELECT 0 AS months_ahead, plan,
           (count(*) FILTER (month_start = TIMESTAMPTZ '2024-07-01 00:00:00+00'))::DOUBLE AS customers
    FROM monthly GROUP BY plan
    UNION ALL
    SELECT months_ahead + 1, next_plan, sum(customers * chance)
    FROM projection JOIN chances USING (plan) WHERE months_ahead < 12 GROUP BY months_ahead, next_plan
)
SELECT months_ahead, plan AS rate_plan_id, customers AS expected_customers
FROM projection
WHERE months_ahead > 0
