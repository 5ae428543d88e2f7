SELECT line_id, doc_date,
       count(gross) OVER so_far AS running_count,
       sum(gross) OVER so_far AS rows_total,
       avg(gross) OVER so_far AS running_avg,
       sum(gross) OVER (ORDER BY doc_date) AS range_total,
       sum(gross) OVER (PARTITION BY distributor_id ORDER BY doc_date, line_id) AS distributor_total
FROM trade_lines
WHERE kind = 'sale'
WINDOW so_far AS (ORDER BY doc_date, line_id)
