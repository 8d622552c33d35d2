SELECT if(grouping(month) = 1, 'analytics_usage_distribution', 'analytics_monthly_trends') AS view_name,
       month, event_type AS service_type, rate_plan_id, count(*) AS event_count,
       count(DISTINCT customer_id) AS customer_count, sum(duration) AS total_duration, sum(charge) AS total_charge
FROM ${incremental_load}
GROUP BY GROUPING SETS ((event_type, rate_plan_id), (month, event_type))
