SELECT line_id, account_list, week_start,
       ((day(week_start) + dayofweek(date_trunc('month', week_start)) - 1) // 7 + 1)::INT AS week_no,
       distributor_id, retailer_code, doc_no, sku_id, qty,
       coalesce(net_rate, 0) AS net_rate,
       if(row_number() OVER (PARTITION BY distributor_id, doc_no ORDER BY account_list, line_id) = 1, invoice_amount, 0)
           AS invoice_amount,
       confirmed
FROM {{account_lines}}
WHERE kind = 'sale'
