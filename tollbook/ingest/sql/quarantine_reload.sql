WITH quarantined AS (
    SELECT file_id, line_no, reason FROM ${judged_lines} WHERE reason IS NOT NULL
), latest AS (
    SELECT *
    FROM usage_corrections SEMI JOIN quarantined USING (file_id, line_no)
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY correction_id DESC) = 1
), replaced AS (
    -- Under this name, the corrections are judged by the statement for delivered lines.
    WITH usage_lines AS (FROM latest)
    SELECT file_id, line_no, reason, duration, if(reason IS NULL, ${event_key}, NULL) AS event_uuid
    FROM ${judged_lines}
), settled AS (
    SELECT file_id, line_no, reason, event_uuid,
           CASE WHEN reason IS NOT NULL THEN 'still_bad'
                WHEN stored.event_uuid IS NOT NULL OR row_number() OVER copies > 1 THEN 'duplicate'
                ELSE 'inserted'
           END AS outcome,
           CASE WHEN stored.event_uuid IS NOT NULL THEN stored.duration
                WHEN reason IS NULL THEN first_value(replaced.duration) OVER copies
           END AS duration
    FROM replaced LEFT JOIN ${stream_file_load} stored USING (event_uuid)
    WINDOW copies AS (PARTITION BY event_uuid ORDER BY file_id, line_no)
)
SELECT file_id, line_no, correction_id, coalesce(outcome, 'uncorrected') AS outcome,
       if(correction_id IS NULL, quarantined.reason, settled.reason) AS reason, event_uuid, duration
FROM quarantined LEFT JOIN latest USING (file_id, line_no) LEFT JOIN settled USING (file_id, line_no)
