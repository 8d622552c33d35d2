WITH hours AS (
    SELECT DISTINCT event_type, date_trunc('hour', event_start_time) AS hour_start
    FROM usage_facts
    WHERE event_start_time <= TIMESTAMPTZ '2024-08-31 12:00:00+00'
)
SELECT event_type AS service_type, hour_start + INTERVAL 1 HOUR AS gap_start,
       lead(hour_start) OVER (PARTITION BY event_type ORDER BY hour_start) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 3600000000 AS silent_hours
FROM hours
QUALIFY silent_hours >= 2
