-- The lines of the files that pass strict validation.
SELECT *
FROM ${judged_lines} SEMI JOIN usage_files USING (file_id) ANTI JOIN ${failure_alerts} USING (file_id)
