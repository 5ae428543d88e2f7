SELECT line_date - dayofweek(line_date)::INT AS week_start, *
FROM (
    SELECT if(kind = 'sale', 'IS', 'IR') AS sale_flag, distributor_id, doc_no, doc_date AS line_date, sku_id,
           if(kind = 'sale', qty, -(coalesce(qty, 0) + coalesce(unsaleable_qty, 0)))::DECIMAL(38, 6) AS pieces,
           if(kind = 'sale', qty * rate + tax, NULL)::DECIMAL(38, 2) AS amount,
           confirmed
    FROM {{account_lines}}
    WHERE kind IN ('sale', 'return')
    UNION ALL
    SELECT sale_flag, distributor_id, doc_no, line_date, sku_id, pieces, subtotal,
           CASE confirm_flag WHEN 'C' THEN 'Y' WHEN 'U' THEN 'N' ELSE confirm_flag END
    FROM {{ledger_direct_billing}} JOIN distributors USING (distributor_id)
)
WHERE line_date <= DATE '2019-11-16'
