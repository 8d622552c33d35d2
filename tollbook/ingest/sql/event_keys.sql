SELECT row_id, ${event_key} AS event_uuid
FROM usage_staged
