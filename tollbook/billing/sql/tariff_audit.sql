WITH rated AS (
    SELECT f.rate_plan_id, f.event_type, charge,
           if(isfinite(duration) AND duration BETWEEN 0 AND 1e9, ceil(duration), NULL)::INTEGER AS units,
           setup_fee + unit_price::DECIMAL(28, 8) * units AS expected
    FROM usage_facts f
    ASOF LEFT JOIN plan_tariffs t
      ON t.rate_plan_id = f.rate_plan_id AND t.event_type = f.event_type AND f.event_start_time >= t.valid_from
    WHERE charge >= 0
)
SELECT rate_plan_id, event_type AS service_type, count(*) AS event_count, count(*) - count(expected) AS unrated_count,
       count(*) FILTER (charge > expected) AS overbilled_count,
       count(*) FILTER (charge < expected) AS underbilled_count,
       coalesce(sum(charge - expected) FILTER (charge > expected), 0) AS overbilled_amount,
       coalesce(sum(expected - charge) FILTER (charge < expected), 0) AS underbilled_amount
FROM rated
GROUP BY ALL
