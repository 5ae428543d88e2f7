SELECT distributor_id, doc_no, min(doc_date) AS invoice_date, sum(gross) AS gross
FROM trade_lines
WHERE kind = 'sale'
GROUP BY ALL
