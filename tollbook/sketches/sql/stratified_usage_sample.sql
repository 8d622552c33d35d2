SELECT ${event_key} AS event_uuid, *, count(*) OVER (PARTITION BY event_type, rate_plan_id) AS stratum_size
FROM usage_facts
QUALIFY row_number() OVER (PARTITION BY event_type, rate_plan_id ORDER BY event_uuid) <= ceil(stratum_size / 100)
