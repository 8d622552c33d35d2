WITH calls AS (
    SELECT event_start_time AS begins, event_start_time + to_seconds(ceil(duration)) AS ends
    FROM usage_facts
    WHERE event_type = 'VOICE' AND charge >= 0 AND isfinite(duration) AND duration > 0 AND duration <= 604800
), changes AS (
    SELECT begins AS instant, 1 AS change FROM calls
    UNION ALL SELECT ends, -1 FROM calls
    UNION ALL SELECT unnest(generate_series(date_trunc('day', begins), ends, INTERVAL 1 DAY)), 0 FROM calls
), levels AS (
    SELECT instant, (sum(sum(change)) OVER (ORDER BY instant))::BIGINT AS calls FROM changes GROUP BY instant
)
SELECT instant::DATE AS event_date, calls AS peak_calls, instant AS peak_time
FROM levels
WHERE calls > 0
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY calls DESC, instant) = 1
