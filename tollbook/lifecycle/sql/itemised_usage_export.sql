SELECT request_id, row_number() OVER items AS item_no, customer_id, event_start_time, event_type, rate_plan_id,
       duration, charge, sum(charge) OVER items AS running_charge
FROM customer_requests JOIN usage_facts USING (customer_id)
WHERE request_kind = 'ITEMISE'
  AND (period_from IS NULL OR event_start_time >= period_from) AND (period_to IS NULL OR event_start_time < period_to)
WINDOW items AS (PARTITION BY request_id ORDER BY event_start_time, event_type, rate_plan_id, charge)
