SELECT 'archive_' || year(doc_date) AS table_name, count(*) AS row_count, count(sku_name) AS named_count,
       sum(qty)::BIGINT AS qty, sum(gross) AS gross, 'sale' AS origin
FROM trade_lines LEFT JOIN skus USING (sku_id)
WHERE kind = 'sale'
GROUP BY table_name
UNION ALL
SELECT 'archive_returns', count(*), 0, sum(qty)::BIGINT, NULL, max('appended') FROM trade_lines WHERE kind = 'return'
