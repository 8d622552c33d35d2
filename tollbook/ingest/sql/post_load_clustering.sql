SELECT strftime(event_start_time, '%Y-%m') AS event_month, count(*) - count(was_stored) AS rows_added,
       rows_added > 0 AS reorganised, count(*) AS event_count, count(DISTINCT event_uuid) AS key_count,
       sum(charge) AS total_charge
FROM ${incremental_load}
LEFT JOIN (SELECT ${event_key} AS event_uuid, true AS was_stored FROM usage_facts) USING (event_uuid)
GROUP BY 1
