SELECT line_id, kind, distributor_id, retailer_code, doc_no, doc_date, sku_id, qty, net_rate
FROM trade_lines
WHERE kind IN ('sale', 'return', 'undelivered') AND coalesce(net_rate, 0) = 0
