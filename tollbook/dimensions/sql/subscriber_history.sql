WITH versions AS (
    SELECT customer_id, changed_at, is_deleted, segment, area FROM ${effective_changes}
    UNION ALL SELECT customer_id, NULL, false, segment, area FROM subscribers
), turns AS (
    FROM versions
    QUALIFY (is_deleted, segment, area) IS DISTINCT FROM
        lag((is_deleted, segment, area)) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to, segment, area
FROM turns
QUALIFY NOT is_deleted
