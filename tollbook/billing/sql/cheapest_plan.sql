WITH current_tariffs AS (
    FROM plan_tariffs
    WHERE valid_from <= TIMESTAMPTZ '2024-08-31 12:00:00+00' AND event_type IN ('VOICE', 'DATA', 'SMS')
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY rate_plan_id, event_type)
), candidates AS (
    FROM current_tariffs JOIN rate_plans USING (rate_plan_id)
    WHERE monthly_fee IS NOT NULL AND setup_fee IS NOT NULL AND unit_price IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY rate_plan_id) = 3
), costs AS (
    SELECT customer_id, c.rate_plan_id, count(DISTINCT date_trunc('month', event_start_time::DATE)) AS active_months,
           monthly_fee * active_months + sum(setup_fee + unit_price::DECIMAL(28, 8) * ceil(duration)::INTEGER) AS cost
    FROM usage_facts JOIN candidates c USING (event_type)
    WHERE charge >= 0 AND isfinite(duration) AND duration BETWEEN 0 AND 1e9
    GROUP BY customer_id, c.rate_plan_id, monthly_fee
)
SELECT customer_id, active_months, rate_plan_id AS best_plan_id, cost AS best_cost
FROM costs
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cost, rate_plan_id) = 1
