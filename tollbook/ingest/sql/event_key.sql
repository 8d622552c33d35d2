-- An expression: the content key of a usage row.
md5(customer_id || '_' || strftime(event_start_time, '%Y-%m-%d %H:%M:%S')
    || rtrim(rtrim(strftime(event_start_time, '.%f'), '0'), '.') || '+00_'
    || event_type || '_' || rate_plan_id || '_' || charge)
