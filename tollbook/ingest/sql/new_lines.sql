-- The first usable line of each delivered event that is not stored.
SELECT *
FROM ${judged_lines} ANTI JOIN usage_facts USING (customer_id, event_start_time, event_type, rate_plan_id, charge)
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, event_start_time, event_type, rate_plan_id, charge ORDER BY file_id, line_no) = 1
