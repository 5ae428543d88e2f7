SELECT line_id, account_list, week_start, distributor_id, retailer_code, doc_no, sku_id,
       -(coalesce(qty, 0) + coalesce(unsaleable_qty, 0)) AS pieces,
       rate, -tax AS tax, coalesce(net_rate, 0) AS net_rate, confirmed
FROM {{account_lines}}
WHERE kind = 'return'
