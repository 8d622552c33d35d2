WITH split AS (
    SELECT file_id, line_no,
           CASE WHEN raw_line = '' THEN []
                WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),)+')
                THEN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           END AS quoted
    FROM usage_lines
), unquoted AS (
    SELECT file_id, line_no, len(quoted)::INTEGER AS field_count,
           if(len(quoted) = 9, [nullif(if(q LIKE '"%', replace(q[2:-2], '""', '"'), q), '') FOR q IN quoted], []) AS f
    FROM split
)
SELECT file_id, line_no, field_count, f[1] AS customer_id, f[2] AS event_start_time, f[3] AS event_type,
       f[4] AS rate_plan_id, f[5] AS billing_flag_one, f[6] AS billing_flag_two, f[7] AS duration,
       f[8] AS charge, f[9] AS month
FROM unquoted
