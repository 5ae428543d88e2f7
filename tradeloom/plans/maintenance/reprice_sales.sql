WITH in_force AS (
    SELECT line_id, price.rate AS new_rate
    FROM trade_lines
    JOIN distributors USING (distributor_id)
    JOIN (SELECT sku_id, unnest(prices) AS price, generate_subscripts(prices, 1) AS entry_no FROM skus) USING (sku_id)
    WHERE kind = 'sale' AND price.state_code = state_code AND price.valid_from <= doc_date
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY price.valid_from DESC, entry_no) = 1
)
SELECT line_id, kind, l.rate AS old_rate, coalesce(new_rate, l.rate) AS rate,
       if(new_rate IS NULL, l.gross, qty * new_rate)::DECIMAL(38, 2) AS gross,
       coalesce(new_rate, l.rate) IS DISTINCT FROM l.rate AS changed
FROM trade_lines l LEFT JOIN in_force USING (line_id)
