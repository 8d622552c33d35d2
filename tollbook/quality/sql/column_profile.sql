WITH frequencies AS (
    SELECT 'customer_id' AS column_name, count(customer_id) AS n FROM usage_staged GROUP BY customer_id
    UNION ALL SELECT 'event_start_time', count(event_start_time) FROM usage_staged GROUP BY event_start_time
    UNION ALL SELECT 'event_type', count(event_type) FROM usage_staged GROUP BY event_type
    UNION ALL SELECT 'rate_plan_id', count(rate_plan_id) FROM usage_staged GROUP BY rate_plan_id
    UNION ALL SELECT 'billing_flag_one', count(billing_flag_one) FROM usage_staged GROUP BY billing_flag_one
    UNION ALL SELECT 'billing_flag_two', count(billing_flag_two) FROM usage_staged GROUP BY billing_flag_two
    UNION ALL SELECT 'duration', count(duration) FROM usage_staged GROUP BY duration
    UNION ALL SELECT 'charge', count(charge) FROM usage_staged GROUP BY charge
    UNION ALL SELECT 'month', count(month) FROM usage_staged GROUP BY month
    UNION ALL SELECT unnest(['customer_id', 'event_start_time', 'event_type', 'rate_plan_id', 'billing_flag_one',
                             'billing_flag_two', 'duration', 'charge', 'month']), 0
)
SELECT column_name, row_count, (row_count - sum(n))::BIGINT AS null_count,
       count(*) FILTER (n > 0) AS distinct_count, max(n) AS top_count
FROM frequencies, (SELECT count(*) AS row_count FROM usage_staged)
GROUP BY column_name, row_count
