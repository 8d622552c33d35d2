WITH classed AS (
    SELECT batch_id,
           CASE WHEN event_uuid IS NULL THEN 'incomplete'
                WHEN event_uuid IN (SELECT ${event_key} FROM usage_facts) THEN 'stored'
                WHEN batch_id > min(batch_id) OVER (PARTITION BY event_uuid) THEN 'earlier'
                WHEN row_id > min(row_id) OVER (PARTITION BY event_uuid, batch_id) THEN 'repeated'
                ELSE 'inserted'
           END AS fate
    FROM usage_staged JOIN ${event_keys} USING (row_id)
)
SELECT batch_id,
       count(*) FILTER (fate = 'incomplete') AS rows_incomplete,
       count(*) FILTER (fate <> 'incomplete') AS rows_staged,
       count(*) FILTER (fate = 'inserted') AS rows_inserted,
       rows_staged - rows_inserted AS duplicates,
       count(*) FILTER (fate = 'stored') AS already_stored,
       count(*) FILTER (fate = 'earlier') AS in_earlier_batch,
       count(*) FILTER (fate = 'repeated') AS repeated_in_batch
FROM classed
GROUP BY batch_id
