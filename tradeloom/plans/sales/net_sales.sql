SELECT doc_date, distributor_id, retailer_code, sku_id, tag,
       sum(pieces)::BIGINT AS qty,
       sum(sign * pieces * net_rate)::DECIMAL(38, 2) AS net_value
FROM (
    SELECT *, 'd' AS tag, 1 AS sign, qty AS pieces FROM trade_lines WHERE kind = 'sale'
    UNION ALL
    SELECT *, 'u', 1, qty FROM trade_lines WHERE kind = 'undelivered' AND bill_status < 3
    UNION ALL
    SELECT *, 's', -1, qty + unsaleable_qty FROM trade_lines WHERE kind = 'return'
)
GROUP BY doc_date, distributor_id, retailer_code, sku_id, tag
