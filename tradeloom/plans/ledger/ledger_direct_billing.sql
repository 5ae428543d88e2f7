WITH billed AS (
    SELECT b.*,
           if(unit = 'PC', 1, listed_ratio)::DECIMAL(19, 3) AS ratio,
           CASE WHEN qty = 0 THEN 0
                WHEN ratio = 0 THEN NULL
                ELSE subtotal::DOUBLE / (qty * coalesce(ratio, 1))::DOUBLE END AS net_rate
    FROM billing_lines b
    JOIN distributors USING (distributor_id)
    LEFT JOIN {{piece_ratios}} USING (sku_id, unit)
    WHERE direct_account = 'Y'
), flagged AS (
    SELECT *, 'DS' AS sale_flag, coalesce(alt_date, doc_date) AS line_date, if(bill_type = 'S1', -1, 1) AS sign,
           round(qty * if(unit = 'DZ', 12, ratio))::DECIMAL(38, 6) AS pieces, discount AS granted
    FROM billed WHERE bill_type IN ('ZF2D', 'ZL2D', 'ZL22', 'S1')
    UNION ALL
    SELECT *, 'G2', doc_date, if(bill_type = 'S2', 1, -1), qty * coalesce(ratio, 1), 0
    FROM billed WHERE bill_type IN ('ZG2D', 'ZC2D', 'ZG22', 'ZC22', 'S2') AND sku_id IN (SELECT sku_id FROM skus)
)
SELECT doc_no, line_no, sale_flag, distributor_id, line_date, sku_id,
       (sign * pieces)::DECIMAL(38, 6) AS pieces,
       (sign * tax)::DECIMAL(18, 2) AS tax,
       granted::DECIMAL(18, 2) AS discount,
       (sign * subtotal)::DECIMAL(18, 2) AS subtotal,
       net_rate
FROM flagged
