WITH active AS (SELECT DISTINCT customer_id, event_start_time::DATE AS active_on FROM usage_facts)
SELECT event_date,
       count(DISTINCT customer_id) FILTER (active_on = event_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (active_on > event_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT active_on AS event_date FROM active)
JOIN active ON active_on BETWEEN event_date - 29 AND event_date
GROUP BY event_date
