WITH needs AS (
    SELECT t.distributor_id, t.sku_id, target_qty, unit, ratio, multiplier, remaining, p.rate, p.pack_price,
           coalesce(h.on_hand, 0) AS held,
           coalesce(i.in_transit, 0) AS coming,
           greatest(0, target_qty - held - coming) AS net_qty,
           if(ratio > 0, (ratio * 1000)::BIGINT, NULL) AS pack_thousandths,
           CASE WHEN multiplier > 0 THEN 'multiplier' WHEN allocated_qty > 0 THEN 'allocation' ELSE 'none' END
               AS adjust_rule,
           list_filter(schemes, lambda entry: entry.active = 'Y' AND entry.zone_code = d.zone_code
                       AND entry.from_date <= DATE '2019-11-20' AND entry.to_date >= DATE '2019-11-20')[1] AS scheme
    FROM {{target_stock}} t
    JOIN {{order_units}} USING (distributor_id, sku_id)
    JOIN distributors d USING (distributor_id)
    JOIN skus USING (sku_id)
    LEFT JOIN {{build_price_list}} p USING (state_code, sku_id)
    LEFT JOIN (
        FROM {{allocation_balance}} JOIN business_calendar USING (biz_year, biz_month)
        WHERE cal_date = DATE '2019-11-20'
    ) USING (distributor_id, sku_id)
    LEFT JOIN {{stock_on_hand}} h ON h.distributor_id = t.distributor_id AND h.planning_sku_id = t.sku_id
    LEFT JOIN {{stock_in_transit}} i ON i.distributor_id = t.distributor_id AND i.planning_sku_id = t.sku_id
    WHERE coalesce(list_count(list_filter(channels, lambda named: named IS DISTINCT FROM d.channel)), 0) = 0
)
SELECT distributor_id, sku_id, target_qty, held AS on_hand, coming AS in_transit, net_qty, unit, ratio,
       ((2000 * net_qty + pack_thousandths) // (2 * pack_thousandths) * ratio)::DECIMAL(38, 3) AS pack_qty,
       adjust_rule,
       CASE adjust_rule
           WHEN 'multiplier' THEN
               (1000 * net_qty + pack_thousandths * multiplier - 1) // (pack_thousandths * multiplier)
               * multiplier * ratio
           WHEN 'allocation' THEN least(pack_qty, 1000 * greatest(remaining, 0) // pack_thousandths * ratio)
           ELSE pack_qty
       END::DECIMAL(38, 3) AS order_qty,
       if(adjust_rule = 'none', coalesce(scheme.base_qty, 0), 0) AS base_qty,
       if(adjust_rule = 'none', coalesce(scheme.free_qty, 0), 0) AS free_qty,
       coalesce(rate, 0) AS rate,
       coalesce(pack_price, 0) AS pack_price
FROM needs
