WITH sums AS (
    SELECT event_type, rate_plan_id, sum(ceil(duration)::BIGINT)::BIGINT AS units
    FROM usage_facts
    WHERE isfinite(duration) AND duration BETWEEN 0 AND 1e9
    GROUP BY event_type, rate_plan_id, customer_id, strftime(event_start_time, '%Y-%m')
), sorted AS (
    SELECT event_type, rate_plan_id, count(*) AS n, list(units ORDER BY units) AS units FROM sums GROUP BY ALL
)
SELECT event_type AS service_type, rate_plan_id, n AS customer_months, units[(50 * n + 99) // 100] AS p50_units,
       units[(90 * n + 99) // 100] AS p90_units, units[(99 * n + 99) // 100] AS p99_units, units[n] AS max_units
FROM sorted
