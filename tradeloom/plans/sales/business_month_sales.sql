SELECT biz_year, biz_month, min(cal_date) AS period_start, max(cal_date) AS period_end,
       count(line_id) AS line_count,
       sum(l.gross) AS gross,
       lag(sum(l.gross)) OVER (ORDER BY biz_year, biz_month) AS previous_gross
FROM business_calendar LEFT JOIN trade_lines l ON doc_date = cal_date AND kind = 'sale'
GROUP BY biz_year, biz_month
