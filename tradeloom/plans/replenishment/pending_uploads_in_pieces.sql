SELECT report_id, distributor_id, sku_id, unit,
       trunc(qty * if(unit = 'PC', 1, listed_ratio))::BIGINT AS closing_pieces,
       trunc(transit_qty * if(unit = 'PC', 1, listed_ratio))::BIGINT AS transit_pieces
FROM stock_reports LEFT JOIN {{piece_ratios}} USING (sku_id, unit)
WHERE kind = 'upload' AND processed = 'N'
