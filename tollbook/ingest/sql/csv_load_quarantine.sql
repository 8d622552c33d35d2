SELECT file_id, count(*) AS lines_read, count(line.reason) AS lines_quarantined,
       count(inserted.charge) AS rows_inserted, lines_read - lines_quarantined - rows_inserted AS duplicates,
       coalesce(sum(inserted.charge), 0) AS inserted_charge
FROM ${judged_lines} line LEFT JOIN ${new_lines} inserted USING (file_id, line_no)
GROUP BY file_id
