WITH periods AS (
    SELECT months, TIMESTAMPTZ '2024-08-31 12:00:00+00' - to_months(months) AS cutoff
    FROM unnest([0, 1, 3, 6, 12]) AS candidates(months)
), customers AS (
    SELECT max(event_start_time) AS last_seen FROM usage_facts GROUP BY customer_id
)
SELECT months AS retention_months, cutoff,
       (SELECT count(*) FROM usage_facts WHERE event_start_time < cutoff) AS rows_expired,
       (SELECT count(*) FROM usage_facts WHERE event_start_time >= cutoff) AS rows_kept,
       (SELECT coalesce(sum(charge), 0) FROM usage_facts WHERE event_start_time < cutoff) AS expired_charge,
       (SELECT count(*) FROM customers WHERE last_seen < cutoff) AS customers_gone
FROM periods
