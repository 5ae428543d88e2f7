SELECT doc_no, line_no,
       ceil(qty)::BIGINT AS qty_up,
       floor(qty)::BIGINT AS qty_down,
       qty_down // 12 AS dozens,
       qty_down % 12 AS loose,
       abs(discount) AS discount_size,
       round(subtotal + tax)::BIGINT AS rounded_total,
       ((cents * 1000 // nullif(thousandths, 0))::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS unit_price,
       (cents * 8 * 5 // 10000)::BIGINT AS simple_interest,
       subtotal::DOUBLE * pow(1.05, 8) AS compounded,
       atan(tax::DOUBLE / nullif(subtotal, 0)::DOUBLE) AS tax_angle
FROM (SELECT DISTINCT *, (subtotal * 100)::HUGEINT AS cents, (qty * 1000)::HUGEINT AS thousandths FROM billing_lines)
