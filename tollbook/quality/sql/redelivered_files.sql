WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS lines
    FROM (SELECT DISTINCT file_id, raw_line FROM usage_lines WHERE raw_line <> '')
)
SELECT a.file_id AS first_file_id, b.file_id AS second_file_id, a.lines AS first_lines, b.lines AS second_lines,
       count(*) AS shared_lines, count(*) = a.lines AND count(*) = b.lines AS same_content
FROM contents a JOIN contents b ON a.raw_line = b.raw_line AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.lines, b.lines
HAVING 2 * count(*) >= least(a.lines, b.lines)
