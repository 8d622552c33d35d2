SELECT date_trunc('hour', event_start_time) AS hour_start, plan_family, count(*) AS event_count,
       sum(charge) AS total_charge
FROM ${staged_events} LEFT JOIN rate_plans USING (rate_plan_id)
GROUP BY ALL
