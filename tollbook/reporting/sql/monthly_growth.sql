WITH totals AS (
    SELECT event_type, date_trunc('month', event_start_time) AS month_start, sum(charge) AS charge
    FROM usage_facts
    GROUP BY ALL
)
SELECT t.event_type AS service_type, strftime(t.month_start, '%Y-%m') AS event_month, t.charge AS total_charge,
       p.charge AS previous_charge, if(p.charge > 0, (t.charge - p.charge)::DOUBLE / p.charge::DOUBLE, NULL) AS growth,
       sum(t.charge) OVER (PARTITION BY t.event_type, year(t.month_start) ORDER BY t.month_start) AS year_to_date_charge
FROM totals t LEFT JOIN totals p ON p.event_type = t.event_type AND p.month_start = t.month_start - INTERVAL 1 MONTH
