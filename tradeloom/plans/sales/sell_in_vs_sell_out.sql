WITH bought AS (
    SELECT biz_year, biz_month, distributor_id, sku_id, sum(coalesce(subtotal, 0)) AS sell_in
    FROM (SELECT DISTINCT * FROM billing_lines) JOIN business_calendar ON cal_date = doc_date
    WHERE bill_type = 'ZF2D' AND sku_id IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT biz_year, biz_month, distributor_id, sku_id, sum(coalesce(qty * net_rate, 0)) AS sell_out
    FROM trade_lines JOIN business_calendar ON cal_date = doc_date
    WHERE kind = 'sale'
    GROUP BY ALL
)
SELECT biz_year, biz_month, distributor_id, sku_id, sell_in, sell_out,
       CASE WHEN sell_in IS NULL THEN 'out_only' WHEN sell_out IS NULL THEN 'in_only' ELSE 'both' END AS side,
       coalesce(sell_in, 0) - coalesce(sell_out, 0) AS gap
FROM bought FULL JOIN sold USING (biz_year, biz_month, distributor_id, sku_id)
