SELECT sku_id, sku_name,
       (SELECT sum(qty) FROM trade_lines l WHERE kind = 'sale' AND l.sku_id = skus.sku_id)::BIGINT AS qty_sold,
       (SELECT max(doc_date) FROM trade_lines l WHERE kind = 'sale' AND l.sku_id = skus.sku_id) AS last_sale_date
FROM skus
