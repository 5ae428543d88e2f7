WITH demand AS (
    SELECT distributor_id, sku_id, avg_daily_qty
    FROM {{latest_demand}}
    QUALIFY row_number() OVER (PARTITION BY distributor_id, sku_id ORDER BY input_id DESC) = 1
), figures AS (
    SELECT distributor_id, sku_id,
           coalesce(demand.avg_daily_qty, 0) AS daily,
           if(target_pieces <> 0, target_pieces, daily * coalesce(safety_days, 0)) AS plain_qty,
           list_filter(uplifts, lambda entry: entry.zone_code = d.zone_code)[1] AS uplift,
           (SELECT biz_week FROM business_calendar WHERE cal_date = DATE '2019-11-20') AS week
    FROM {{blank_order_lines}}
    JOIN distributors d USING (distributor_id)
    JOIN skus USING (sku_id)
    LEFT JOIN demand USING (distributor_id, sku_id)
    LEFT JOIN {{effective_overrides}} USING (distributor_id, sku_id)
    WHERE promo_end IS NULL OR promo_end >= DATE '2019-11-20'
)
SELECT distributor_id, sku_id, daily AS avg_daily_qty, plain_qty,
       coalesce(CASE week WHEN 4 THEN uplift.w4_pct WHEN 5 THEN uplift.w5_pct WHEN 6 THEN uplift.w6_pct END, 0)
           AS uplift_pct,
       plain_qty + plain_qty * uplift_pct // 100 AS target_qty
FROM figures
