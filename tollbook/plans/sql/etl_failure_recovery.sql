WITH undisturbed AS ${etl_end_to_end},
untouched AS (
    SELECT 1 AS exit_status, 'Input File Missing' AS subject, 0 AS rows_inserted, 0 AS rows_deleted,
           0 AS files_alerted, count(*) AS table_rows, sum(charge) AS total_charge
    FROM usage_facts
), loaded AS (
    SELECT count(*) AS table_rows, sum(charge) AS total_charge, (SELECT count(*) FROM ${failure_alerts}) AS alerted
    FROM (SELECT ${event_key}, charge FROM usage_facts UNION SELECT event_uuid, charge FROM ${csv_load_strict})
), inbox AS (
    SELECT count(received_at) > 0 AS has_files FROM usage_files
)
SELECT run_no, untouched.* FROM (VALUES (1), (2), (3)) runs(run_no), untouched, inbox WHERE run_no = 1 OR NOT has_files
UNION ALL
SELECT 2, 1, 'Unexpected System Error', rows_inserted, 0, alerted, table_rows, loaded.total_charge
FROM undisturbed, loaded, inbox WHERE has_files
UNION ALL
SELECT 3, 0, NULL, 0, rows_deleted, alerted, rows_kept, undisturbed.total_charge
FROM undisturbed, loaded, inbox WHERE has_files
