WITH days AS (
    SELECT customer_id, event_start_time::DATE AS event_date, sum(charge) AS spend FROM usage_facts GROUP BY ALL
)
SELECT d.customer_id, d.event_date, d.spend AS day_charge, count(*)::INTEGER AS history_days,
       sum(h.spend) AS history_charge
FROM days d JOIN days h ON h.customer_id = d.customer_id AND h.event_date BETWEEN d.event_date - 28 AND d.event_date - 1
GROUP BY ALL
HAVING history_days >= 5 AND history_charge > 0 AND day_charge * history_days > 5 * history_charge
