SELECT line_id, entry_no::INT AS entry_no, sku_id, zone_code, qty,
       if(qty > 0 AND scheme.base_qty > 0 AND scheme.free_qty > 0, qty // scheme.base_qty * scheme.free_qty, 0)
           AS free_pieces
FROM trade_lines
JOIN distributors USING (distributor_id)
JOIN (SELECT sku_id, unnest(schemes) AS scheme, generate_subscripts(schemes, 1) AS entry_no FROM skus) USING (sku_id)
WHERE kind = 'sale' AND scheme.active = 'Y' AND scheme.zone_code = zone_code
  AND doc_date BETWEEN scheme.from_date AND scheme.to_date
