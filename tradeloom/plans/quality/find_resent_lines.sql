SELECT first_line_id, kind, distributor_id, doc_no, sku_id, qty, rate,
       count(*) AS copies,
       max(created_at) AS last_created_at,
       sum(coalesce(gross, 0)) FILTER (line_id <> first_line_id) AS excess_gross
FROM (
    SELECT *, min(line_id) OVER (PARTITION BY kind, distributor_id, doc_no, sku_id, qty, rate) AS first_line_id
    FROM trade_lines
)
GROUP BY ALL
HAVING count(*) > 1
