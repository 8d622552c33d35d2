WITH months AS (
    SELECT customer_id, strftime(event_start_time, '%Y-%m') AS event_month,
           last(rate_plan_id ORDER BY event_start_time, rate_plan_id) AS rate_plan_id, count(*) AS event_count,
           coalesce(sum(charge) FILTER (charge > 0), 0) AS usage_charge,
           coalesce(sum(charge) FILTER (charge < 0), 0) AS refunds
    FROM usage_facts
    GROUP BY customer_id, event_month
)
SELECT months.*, monthly_fee, round(usage_charge + refunds + coalesce(monthly_fee, 0), 2) AS amount_due
FROM months LEFT JOIN rate_plans USING (rate_plan_id)
