WITH reached AS (
    SELECT campaign_id, customer_id, min(contacted_at) AS reached_at
    FROM campaign_contacts
    WHERE customer_id IS NOT NULL AND contacted_at IS NOT NULL
    GROUP BY ALL
), nearby AS (
    SELECT campaign_id, r.customer_id, charge, event_start_time < reached_at AS is_before
    FROM reached r
    LEFT JOIN usage_facts f
      ON f.customer_id = r.customer_id
     AND event_start_time >= reached_at - INTERVAL 336 HOUR AND event_start_time < reached_at + INTERVAL 336 HOUR
)
SELECT campaign_id, count(DISTINCT customer_id) AS customers_reached,
       count(DISTINCT customer_id) FILTER (is_before) AS active_before,
       count(DISTINCT customer_id) FILTER (NOT is_before) AS active_after,
       count(*) FILTER (is_before) AS events_before, count(*) FILTER (NOT is_before) AS events_after,
       coalesce(sum(charge) FILTER (is_before), 0) AS charge_before,
       coalesce(sum(charge) FILTER (NOT is_before), 0) AS charge_after
FROM nearby
GROUP BY campaign_id
