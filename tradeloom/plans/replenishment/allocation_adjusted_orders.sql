SELECT distributor_id, sku_id, adjust_rule, multiplier, remaining, net_qty, ratio, pack_qty, order_qty
FROM {{suggested_orders}}
JOIN skus USING (sku_id)
LEFT JOIN (
    FROM {{allocation_balance}} JOIN business_calendar USING (biz_year, biz_month)
    WHERE cal_date = DATE '2019-11-20' AND allocated_qty > 0
) USING (distributor_id, sku_id)
WHERE adjust_rule <> 'none'
