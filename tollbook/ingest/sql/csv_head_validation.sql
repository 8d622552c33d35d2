WITH faults AS (
    SELECT DISTINCT ON (file_id) file_id, place, field_count
    FROM ${judged_lines}
    WHERE place <= 5 AND reason = 'field_count'
    ORDER BY place
)
SELECT f.file_id,
       CASE WHEN received_at IS NULL THEN 'missing' WHEN place IS NULL THEN 'valid' ELSE 'invalid' END AS status,
       place::INTEGER AS bad_row, field_count
FROM usage_files f LEFT JOIN faults ON faults.file_id = f.file_id AND received_at IS NOT NULL
