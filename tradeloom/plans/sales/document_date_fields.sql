SELECT line_id,
       (dayofweek(doc_date) + 1)::INT AS weekday_no,
       dayname(doc_date) AS weekday_name,
       upper(strftime(doc_date, '%b')) AS month_label,
       ((dayofyear(doc_date) + dayofweek(date_trunc('year', doc_date)) - 1) // 7 + 1)::INT AS week_of_year,
       concat(year(doc_date - INTERVAL 3 MONTH), '-', year(doc_date + INTERVAL 9 MONTH)) AS fiscal_year,
       strftime(doc_date, '%Y/%m/%d') AS slash_date,
       last_day(doc_date) AS month_end,
       date_trunc('month', doc_date)::DATE - 1 AS previous_month_end,
       (doc_date + INTERVAL 2 MONTH)::DATE AS due_date,
       (created_at::DATE - doc_date)::INT AS delay_days,
       date_diff('month', doc_date, created_at::DATE)::INT AS delay_months,
       date_trunc('minute', created_at + INTERVAL 30 SECOND) AS created_minute
FROM trade_lines
