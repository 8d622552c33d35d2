WITH sized AS (
    SELECT *, (SELECT count(*) FROM usage_lines l WHERE l.file_id = f.file_id) AS line_count
    FROM usage_files f
    WHERE received_at IS NOT NULL
)
SELECT file_id, line_count,
       avg(line_count) OVER (ORDER BY received_at, file_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN line_count = 0 THEN 'empty' WHEN line_count < baseline / 2 THEN 'low'
            WHEN line_count > baseline * 2 THEN 'high' ELSE 'normal' END AS status
FROM sized
