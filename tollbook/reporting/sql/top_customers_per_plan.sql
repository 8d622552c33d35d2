WITH totals AS (
    SELECT strftime(event_start_time, '%Y-%m') AS event_month, rate_plan_id, customer_id,
           sum(charge) AS total_charge, count(*) AS event_count
    FROM usage_facts
    GROUP BY ALL
)
SELECT event_month, rate_plan_id,
       row_number() OVER (
           PARTITION BY event_month, rate_plan_id ORDER BY total_charge DESC, customer_id)::INTEGER AS place,
       customer_id, total_charge, event_count
FROM totals
QUALIFY place <= 10
