WITH loaded AS ${incremental_load},
billed AS ${customer_monthly_bill},
corrected AS (WITH usage_facts AS (FROM loaded) FROM ${customer_monthly_bill})
SELECT customer_id, event_month, c.event_count - coalesce(b.event_count, 0) AS late_events,
       b.amount_due AS billed_amount, c.amount_due AS corrected_amount,
       c.amount_due - coalesce(b.amount_due, 0) AS adjustment
FROM corrected c LEFT JOIN billed b USING (customer_id, event_month)
WHERE late_events > 0 AND event_month < '2024-08'
