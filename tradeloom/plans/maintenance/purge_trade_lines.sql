SELECT line_id, kind, distributor_id, sku_id, bill_status
FROM trade_lines
WHERE (kind = 'undelivered' AND bill_status >= 3) IS NOT TRUE
  AND distributor_id NOT IN (SELECT distributor_id FROM distributors WHERE active = 'N')
  AND sku_id IN (SELECT sku_id FROM skus)
