WITH faults AS (
    SELECT file_id,
           min(place) FILTER (place <= 5 AND reason = 'field_count') AS malformed,
           first(field_count ORDER BY place) FILTER (reason = 'field_count') AS field_count,
           min(place) FILTER (reason <> 'field_count') AS unstorable
    FROM ${judged_lines}
    GROUP BY file_id
)
SELECT file_id, file_name,
       CASE WHEN received_at IS NULL THEN 'Input File Missing'
            WHEN malformed IS NOT NULL THEN 'Data Validation Error'
            WHEN unstorable IS NOT NULL THEN 'Database Error'
       END AS subject,
       if(received_at IS NULL, NULL, coalesce(malformed, unstorable)) AS bad_row,
       concat('File ''', file_name, '''', ', row ' || bad_row, ': ',
              CASE WHEN received_at IS NULL THEN 'was not received'
                   WHEN malformed IS NOT NULL
                   THEN 'needs 9 fields but has ' || coalesce(field_count::TEXT, 'broken quoting')
                   ELSE 'has an invalid value or lacks an identifying one'
              END, '.') AS body
FROM usage_files LEFT JOIN faults USING (file_id)
WHERE subject IS NOT NULL
