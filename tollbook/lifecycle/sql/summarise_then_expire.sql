SELECT strftime(event_start_time, '%Y-%m') AS event_month, event_type AS service_type, rate_plan_id,
       count(*) FILTER (event_start_time < TIMESTAMPTZ '2024-02-29 12:00:00+00') AS archived_events,
       count(*) FILTER (event_start_time >= TIMESTAMPTZ '2024-02-29 12:00:00+00') AS live_events,
       sum(duration) AS total_duration, sum(charge) AS total_charge
FROM usage_facts
GROUP BY ALL
