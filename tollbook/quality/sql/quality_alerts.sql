WITH clocked AS (
    SELECT *, max(received_at) OVER (PARTITION BY batch_id) AS as_of FROM usage_staged
), issues AS (
    SELECT batch_id, as_of, 1 AS place,
           format('- Missing values (cust/time/type): {}/0/{} in {} recent rows.',
                  count(*) - count(customer_id), count(*) - count(event_type), count(*)) AS line
    FROM clocked
    WHERE event_start_time >= as_of - INTERVAL 24 HOUR AND event_start_time < as_of
    GROUP BY batch_id, as_of
    HAVING bool_or(customer_id IS NULL OR event_type IS NULL)
    UNION ALL
    SELECT batch_id, as_of, 2, format('- Future-dated events: {}.', count(*))
    FROM clocked WHERE event_start_time > as_of GROUP BY batch_id, as_of
)
SELECT batch_id, as_of, 'Data Quality Issues Found' AS subject, count(*)::INTEGER AS issue_count,
       string_agg(line, chr(10) ORDER BY place) AS issue_lines
FROM issues
GROUP BY batch_id, as_of
