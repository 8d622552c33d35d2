WITH runs AS (
    SELECT file_id, received_at, received_at - INTERVAL 6 MONTH AS cutoff, subject IS NULL AS succeeded,
           row_number() OVER (ORDER BY received_at, file_id) AS run
    FROM usage_files LEFT JOIN ${failure_alerts} USING (file_id)
    WHERE received_at IS NOT NULL
), arrivals AS (
    SELECT run, ${event_key} AS event_uuid, event_start_time, count(*) AS copies
    FROM ${accepted_lines} JOIN runs USING (file_id)
    WHERE reason IS NULL
    GROUP BY ALL
), fated AS (
    SELECT *, (SELECT coalesce(min(r.run), 1e9) FROM runs r
               WHERE r.succeeded AND r.run >= a.run AND a.event_start_time < r.cutoff) AS deleted_in
    FROM arrivals a
), insertions AS (
    SELECT * FROM fated QUALIFY coalesce(lag(deleted_in) OVER (PARTITION BY event_uuid ORDER BY run) < run, true)
)
SELECT file_id, succeeded,
       if(succeeded, (SELECT coalesce(sum(copies), 0)::BIGINT FROM arrivals a WHERE a.run = r.run), NULL)
           AS rows_staged,
       if(succeeded, count(*) FILTER (i.run = r.run), NULL) AS rows_inserted,
       if(succeeded, count(*) FILTER (event_start_time > received_at), NULL) AS future_date_count,
       if(succeeded, count(*) FILTER (deleted_in = r.run), NULL) AS rows_deleted,
       count(*) FILTER (deleted_in > r.run) AS table_rows
FROM runs r LEFT JOIN insertions i ON r.run BETWEEN i.run AND i.deleted_in
GROUP BY file_id, succeeded, r.run
