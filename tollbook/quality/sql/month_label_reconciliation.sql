SELECT strftime(event_start_time, '%Y-%m') AS event_month, month,
       coalesce(month = strftime(event_start_time, '%Y-%m'), false) AS agrees,
       count(*) AS event_count, count(DISTINCT customer_id) AS customer_count, sum(charge) AS total_charge
FROM usage_facts
GROUP BY ALL
