-- Every line with its position in the file, its typed values and its fault, if it has one.
WITH forms AS (
    SELECT ' *[+-]?\d+ *' AS whole, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number,
           ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
           || '(Z|[+-]([01]\d|2[0-3])(:[0-5]\d)?)? *' AS instant
), typed AS (
    SELECT file_id, line_no, field_count, t,
           if(regexp_full_match(t.customer_id, whole), TRY_CAST(t.customer_id AS INTEGER), NULL)::BIGINT AS customer_id,
           if(regexp_full_match(t.event_start_time, instant),
              TRY_CAST(trim(t.event_start_time) AS TIMESTAMPTZ), NULL) AS event_start_time,
           if(length(rtrim(t.event_type, ' ')) <= 50, t.event_type[:50], NULL) AS event_type,
           if(regexp_full_match(t.rate_plan_id, whole),
              TRY_CAST(t.rate_plan_id AS INTEGER), NULL)::BIGINT AS rate_plan_id,
           if(regexp_full_match(t.billing_flag_one, whole),
              TRY_CAST(t.billing_flag_one AS INTEGER), NULL) AS billing_flag_one,
           if(regexp_full_match(t.billing_flag_two, whole),
              TRY_CAST(t.billing_flag_two AS INTEGER), NULL) AS billing_flag_two,
           if(regexp_full_match(t.duration, number) AND isfinite(TRY_CAST(t.duration AS DOUBLE)),
              TRY_CAST(t.duration AS DOUBLE), NULL) AS duration,
           if(regexp_full_match(t.charge, number), TRY_CAST(trim(t.charge) AS DECIMAL(18, 8)), NULL) AS charge,
           if(length(rtrim(t.month, ' ')) <= 7, t.month[:7], NULL) AS month
    FROM ${csv_scan_fields} t, forms
), faults AS (
    SELECT * EXCLUDE (t),
           CASE WHEN customer_id IS NULL AND t.customer_id IS NOT NULL THEN 'customer_id'
                WHEN event_start_time IS NULL AND t.event_start_time IS NOT NULL THEN 'event_start_time'
                WHEN event_type IS NULL AND t.event_type IS NOT NULL THEN 'event_type'
                WHEN rate_plan_id IS NULL AND t.rate_plan_id IS NOT NULL THEN 'rate_plan_id'
                WHEN billing_flag_one IS NULL AND t.billing_flag_one IS NOT NULL THEN 'billing_flag_one'
                WHEN billing_flag_two IS NULL AND t.billing_flag_two IS NOT NULL THEN 'billing_flag_two'
                WHEN duration IS NULL AND t.duration IS NOT NULL THEN 'duration'
                WHEN charge IS NULL AND t.charge IS NOT NULL THEN 'charge'
                WHEN month IS NULL AND t.month IS NOT NULL THEN 'month'
           END AS invalid_column,
           CASE WHEN customer_id IS NULL THEN 'customer_id'
                WHEN event_start_time IS NULL THEN 'event_start_time'
                WHEN event_type IS NULL THEN 'event_type'
                WHEN rate_plan_id IS NULL THEN 'rate_plan_id'
                WHEN charge IS NULL THEN 'charge'
           END AS empty_column
    FROM typed
)
SELECT * EXCLUDE (invalid_column, empty_column),
       row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place,
       CASE WHEN field_count IS DISTINCT FROM 9 THEN 'field_count'
            WHEN invalid_column IS NOT NULL THEN 'bad_value'
            WHEN empty_column IS NOT NULL THEN 'missing_key'
       END AS reason,
       if(field_count = 9, coalesce(invalid_column, empty_column), NULL) AS column_name
FROM faults
