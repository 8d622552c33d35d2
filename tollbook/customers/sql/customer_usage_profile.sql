WITH past AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, rate_plan_id) AS plan_events
    FROM usage_facts
    WHERE event_start_time <= TIMESTAMPTZ '2024-08-31 12:00:00+00'
)
SELECT customer_id, min(event_start_time) AS first_seen, max(event_start_time) AS last_seen,
       count(DISTINCT event_start_time::DATE) AS active_days, count(*) AS event_count,
       count(*) FILTER (event_type = 'VOICE') AS voice_events, count(*) FILTER (event_type = 'DATA') AS data_events,
       count(*) FILTER (event_type = 'SMS') AS sms_events,
       event_count - voice_events - data_events - sms_events AS other_events, sum(charge) AS total_charge,
       count(DISTINCT rate_plan_id) AS plan_count,
       first(rate_plan_id ORDER BY plan_events DESC, rate_plan_id) AS main_plan_id
FROM past
GROUP BY customer_id
