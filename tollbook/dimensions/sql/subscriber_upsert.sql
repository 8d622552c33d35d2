WITH last_changes AS (
    FROM ${effective_changes} QUALIFY changed_at = max(changed_at) OVER (PARTITION BY customer_id)
)
SELECT customer_id, if(change_id IS NULL, s.segment, c.segment) AS segment,
       if(change_id IS NULL, s.area, c.area) AS area, activated_on, change_id AS last_change_id
FROM subscribers s FULL JOIN last_changes c USING (customer_id)
WHERE is_deleted IS NOT TRUE
