SELECT event.*
FROM ${stream_file_load} event
ANTI JOIN customer_requests request
    ON request.customer_id = event.customer_id AND request_kind = 'ERASE' AND event_start_time <= requested_at
