SELECT distributor_id, planning_sku_id,
       trunc(sum(coalesce(qty * if(unit = 'PC', 1, listed_ratio)::DECIMAL(19, 3), 0)))::BIGINT AS in_transit,
       count(*) AS line_count
FROM billing_lines
JOIN {{planning_sku_map}} USING (sku_id)
LEFT JOIN {{piece_ratios}} USING (sku_id, unit)
WHERE bill_type = 'ZF2D' AND doc_date >= DATE '2019-11-10' AND coalesce(rtrim(receipt_no, ' '), '') IN ('', '0')
GROUP BY ALL
