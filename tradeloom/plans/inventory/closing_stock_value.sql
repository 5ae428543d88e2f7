SELECT report_id, year(reported_at)::INT AS stock_year, month(reported_at)::INT AS stock_month,
       distributor_id, sku_id, qty,
       coalesce(if(stock_year <= 2016, list_price * qty, round(list_price * qty)), 0)::DECIMAL(38, 2) AS list_value,
       coalesce(if(stock_year <= 2016, retailer_price * qty, round(retailer_price * qty)), 0)::DECIMAL(38, 2)
           AS retailer_value,
       (net_rate * qty)::DECIMAL(38, 2) AS net_value
FROM (
    SELECT * REPLACE (list_price::DECIMAL(16, 2) AS list_price, retailer_price::DECIMAL(16, 2) AS retailer_price)
    FROM stock_reports
)
WHERE kind = 'month_end' AND qty <> 0
