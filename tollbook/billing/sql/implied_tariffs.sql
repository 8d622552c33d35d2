SELECT rate_plan_id, event_type AS service_type, strftime(event_start_time, '%Y-%m') AS event_month,
       count(*) AS event_count, regr_slope(charge, duration) AS unit_price,
       regr_intercept(charge, duration) AS setup_fee, regr_r2(charge, duration) AS r_squared
FROM usage_facts
WHERE charge > 0 AND isfinite(duration) AND duration BETWEEN 0 AND 1e9
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT duration) > 1 AND count(DISTINCT charge) > 1
