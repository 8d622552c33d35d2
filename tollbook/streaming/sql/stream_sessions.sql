WITH usage_facts AS ${staged_events}
SELECT * EXCLUDE (service_count)
FROM ${usage_sessions}
