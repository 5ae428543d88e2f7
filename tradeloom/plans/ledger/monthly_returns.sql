WITH periods AS (
    SELECT min(cal_date) AS period_start, max(cal_date) AS period_end
    FROM business_calendar
    GROUP BY biz_year, biz_month
    HAVING max(cal_date) < DATE '2019-11-20'
)
SELECT line_id, account_list, period_start, period_end, distributor_id, retailer_code, category, sku_id,
       -(coalesce(qty, 0) + coalesce(unsaleable_qty, 0)) AS pieces,
       rate, -tax AS tax, coalesce(net_rate, 0) AS net_rate, confirmed
FROM {{account_lines}} JOIN periods ON doc_date BETWEEN period_start AND period_end
WHERE kind = 'return'
