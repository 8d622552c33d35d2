WITH batches AS (
    SELECT batch_id, count(*) AS row_count FROM usage_staged GROUP BY ALL
), stored AS (
    SELECT event_type, rate_plan_id, count(*) AS n FROM usage_facts GROUP BY ALL
), cells AS (
    SELECT batch_id, event_type, rate_plan_id, sum(in_batch) AS in_batch, sum(in_store) AS in_store
    FROM (SELECT batch_id, event_type, rate_plan_id, 1 AS in_batch, 0 AS in_store FROM usage_staged
          UNION ALL SELECT batch_id, event_type, rate_plan_id, 0, n FROM batches, stored)
    GROUP BY ALL
)
SELECT batch_id, row_count, count(*) FILTER (in_store = 0) AS new_cells,
       sum(abs(in_batch / row_count - in_store / (SELECT sum(n) FROM stored))) / 2 AS drift
FROM cells JOIN batches USING (batch_id)
GROUP BY batch_id, row_count
