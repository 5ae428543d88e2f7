SELECT line_id,
       created_at::DATE AS load_day,
       date_trunc('month', created_at)::DATE AS load_month,
       day(last_day(created_at))::INT AS days_in_month,
       ((epoch_us(created_at) - epoch_us(load_day)) * 0.000001)::DECIMAL(11, 6) AS seconds_into_day,
       date_trunc('millisecond', created_at + INTERVAL 500 MICROSECOND) AS to_millisecond,
       date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS to_second,
       0 AS utc_offset_minutes
FROM trade_lines
