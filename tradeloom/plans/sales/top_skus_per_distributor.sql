WITH ranked AS (
    SELECT distributor_id, sku_id, sum(l.gross) AS gross,
           row_number() OVER (PARTITION BY distributor_id ORDER BY sum(l.gross) DESC, sku_id) AS place
    FROM trade_lines l
    WHERE kind = 'sale' AND l.gross IS NOT NULL
    GROUP BY distributor_id, sku_id
    QUALIFY place <= 3
)
SELECT distributor_id, coalesce(place, 0)::INT AS place, sku_id, sku_name, gross
FROM distributors LEFT JOIN ranked USING (distributor_id) LEFT JOIN skus USING (sku_id)
