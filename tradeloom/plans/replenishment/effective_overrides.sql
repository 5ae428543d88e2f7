SELECT distributor_id, sku_id, input_id, biz_year, biz_month, avg_daily_qty, target_pieces, safety_days
FROM plan_inputs
WHERE kind = 'override' AND biz_year IS NOT NULL AND biz_month IS NOT NULL
  AND [biz_year, biz_month] <= (SELECT [biz_year, biz_month] FROM business_calendar WHERE cal_date = DATE '2019-11-20')
QUALIFY row_number() OVER (
    PARTITION BY distributor_id, sku_id ORDER BY biz_year DESC, biz_month DESC, input_id DESC
) = 1 AND (safety_days <> 0 OR target_pieces <> 0)
