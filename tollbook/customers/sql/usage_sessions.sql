WITH marked AS (
    SELECT *, event_start_time > lag(event_start_time) OVER (PARTITION BY customer_id ORDER BY event_start_time)
                                 + INTERVAL 30 MINUTE AS after_gap
    FROM usage_facts
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY event_start_time) AS session_no
    FROM marked
)
SELECT customer_id, min(event_start_time) AS session_start, max(event_start_time) AS last_event_time,
       count(*) AS event_count, count(DISTINCT event_type) AS service_count, sum(charge) AS total_charge
FROM numbered
GROUP BY customer_id, session_no
