WITH RECURSIVE requests AS MATERIALIZED (
    SELECT line_id, distributor_id, sku_id, qty, created_at,
           row_number() OVER (PARTITION BY distributor_id, sku_id ORDER BY created_at, line_id) AS turn
    FROM trade_lines
    WHERE kind = 'sale' AND qty > 0
), opening AS (
    SELECT distributor_id, sku_id, sum(qty) AS stock
    FROM (
        FROM stock_reports WHERE kind = 'snapshot'
        QUALIFY rank() OVER (PARTITION BY distributor_id, sku_id ORDER BY reported_at) = 1
    )
    GROUP BY ALL
), replay AS (
    SELECT distributor_id, sku_id, 0::BIGINT AS turn, false AS accepted, coalesce(stock, 0)::BIGINT AS stock_after
    FROM requests LEFT JOIN opening USING (distributor_id, sku_id)
    WHERE requests.turn = 1
    UNION ALL
    SELECT r.distributor_id, r.sku_id, r.turn, qty <= stock_after, stock_after - if(qty <= stock_after, qty, 0)
    FROM replay p JOIN requests r ON r.distributor_id = p.distributor_id AND r.sku_id = p.sku_id AND r.turn = p.turn + 1
)
SELECT line_id, distributor_id, sku_id, qty, accepted, stock_after,
       if(accepted, row_number() OVER (PARTITION BY accepted ORDER BY created_at, line_id), NULL) AS sale_no
FROM requests JOIN replay USING (distributor_id, sku_id, turn)
