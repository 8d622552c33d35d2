WITH accepted AS ${accepted_lines},
inserted AS (
    FROM ${csv_load_strict}
    ANTI JOIN usage_facts USING (customer_id, event_start_time, event_type, rate_plan_id, charge)
), files AS (
    SELECT count(*) - count(subject) AS files_loaded, count(subject) AS files_failed
    FROM usage_files LEFT JOIN ${failure_alerts} USING (file_id)
), lines AS (
    SELECT count(reason) AS lines_skipped, count(*) - count(reason) AS rows_staged FROM accepted
), loaded AS (
    SELECT count(event_uuid) AS rows_inserted,
           count(*) FILTER (event_start_time > TIMESTAMPTZ '2024-08-31 12:00:00+00') AS future_date_count,
           count(*) FILTER (event_start_time < TIMESTAMPTZ '2024-02-29 12:00:00+00') AS rows_deleted,
           count(*) - rows_deleted AS rows_kept,
           sum(charge) FILTER (event_start_time >= TIMESTAMPTZ '2024-02-29 12:00:00+00') AS total_charge
    FROM (FROM usage_facts UNION ALL BY NAME FROM inserted)
)
SELECT files.*, lines.*, rows_inserted, rows_staged - rows_inserted AS duplicates, loaded.* EXCLUDE (rows_inserted)
FROM files, lines, loaded
