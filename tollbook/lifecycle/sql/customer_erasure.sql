WITH orders AS (
    SELECT customer_id, max(requested_at) AS erased_until, count(*) AS request_count
    FROM customer_requests
    WHERE request_kind = 'ERASE' AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, erased_until, request_count,
       count(*) FILTER (event_start_time <= erased_until) AS rows_erased,
       count(*) FILTER (event_start_time > erased_until) AS rows_left
FROM orders LEFT JOIN usage_facts USING (customer_id)
GROUP BY customer_id, erased_until, request_count
