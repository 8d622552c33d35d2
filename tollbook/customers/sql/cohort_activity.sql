WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(event_start_time)::DATE) AS cohort FROM usage_facts GROUP BY ALL)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort::DATE, event_start_time::DATE)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS active_share,
       sum(charge) AS total_charge
FROM usage_facts JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
