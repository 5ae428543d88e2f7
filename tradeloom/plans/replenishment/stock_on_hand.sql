SELECT distributor_id, planning_sku_id, sum(coalesce(qty, 0))::BIGINT AS on_hand, max(reported_at) AS stock_at
FROM (
    FROM stock_reports
    WHERE kind = 'snapshot' AND reported_at::DATE <= DATE '2019-11-20'
    QUALIFY rank() OVER (PARTITION BY distributor_id, sku_id ORDER BY reported_at DESC) = 1
)
JOIN {{planning_sku_map}} USING (sku_id)
GROUP BY ALL
