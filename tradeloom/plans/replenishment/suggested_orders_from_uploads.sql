WITH winners AS (
    FROM {{pending_uploads_in_pieces}}
    QUALIFY row_number() OVER (PARTITION BY distributor_id, sku_id ORDER BY if(unit = 'PC', 0, 1), report_id DESC) = 1
), uploaded AS (
    SELECT distributor_id, planning_sku_id AS sku_id, sum(closing_pieces) AS closing, sum(transit_pieces) AS transit
    FROM winners JOIN {{planning_sku_map}} USING (sku_id)
    GROUP BY distributor_id, planning_sku_id
), needs AS (
    SELECT distributor_id, sku_id, target_qty,
           coalesce(closing, 0)::BIGINT AS on_hand,
           coalesce(transit, 0)::BIGINT AS in_transit,
           greatest(0, target_qty - coalesce(closing, 0) - coalesce(transit, 0))::BIGINT AS net_qty,
           unit, ratio
    FROM {{suggested_orders}} LEFT JOIN uploaded USING (distributor_id, sku_id)
    WHERE distributor_id IN (SELECT distributor_id FROM winners)
)
SELECT *,
       if(ratio > 0, (2000 * net_qty + (ratio * 1000)::BIGINT) // (ratio * 2000)::BIGINT * ratio, NULL)::DECIMAL(38, 3)
           AS pack_qty
FROM needs
