WITH checked AS (
    SELECT *, event_start_time >= TIMESTAMPTZ '2024-08-31 12:00:00+00' - INTERVAL 24 HOUR
              AND event_start_time < TIMESTAMPTZ '2024-08-31 12:00:00+00' AS recent
    FROM (SELECT 'usage_facts' AS checked_table, * FROM usage_facts
          UNION ALL BY NAME SELECT 'usage_staged' AS checked_table, * FROM usage_staged)
)
SELECT checked_table, 'missing_values' AS check_name,
       format('Missing values (cust/time/type): {}/0/{} in {} recent rows.',
              count(*) - count(customer_id), count(*) - count(event_type), count(*)) AS message
FROM checked WHERE recent GROUP BY checked_table HAVING bool_or(customer_id IS NULL OR event_type IS NULL)
UNION ALL
SELECT checked_table, 'future_events', format('Future-dated events: {}.', count(*))
FROM checked WHERE event_start_time > TIMESTAMPTZ '2024-08-31 12:00:00+00' GROUP BY checked_table
