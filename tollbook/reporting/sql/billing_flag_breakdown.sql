SELECT event_type AS service_type, billing_flag_one, billing_flag_two, count(*) AS event_count,
       count(*) FILTER (charge = 0) AS free_count, count(*) FILTER (charge < 0) AS refund_count,
       sum(charge) AS total_charge, count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share_of_service
FROM usage_facts
GROUP BY event_type, billing_flag_one, billing_flag_two
