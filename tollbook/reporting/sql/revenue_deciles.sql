WITH ranked AS (
    SELECT spend, (row_number() OVER (ORDER BY spend DESC, customer_id) - 1) * 10 // count(*) OVER () + 1 AS decile
    FROM (SELECT customer_id, sum(charge) AS spend FROM usage_facts GROUP BY ALL)
)
SELECT decile::INTEGER AS decile, count(*) AS customer_count, sum(spend) AS total_charge,
       min(spend) AS min_spend, max(spend) AS max_spend,
       CASE WHEN sum(sum(spend)) OVER () > 0
            THEN (sum(sum(spend)) OVER (ORDER BY decile))::DOUBLE / (sum(sum(spend)) OVER ())::DOUBLE
       END AS cumulative_share
FROM ranked
GROUP BY decile
