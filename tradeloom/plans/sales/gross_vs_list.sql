SELECT biz_year, biz_month, distributor_id, sku_id, distributor_name, sku_name,
       sum(l.qty)::BIGINT AS qty,
       sum(list_price * l.qty) AS list_value,
       sum(l.gross) AS gross,
       sum(l.gross - list_price * l.qty) AS gross_minus_list,
       sum(scheme_disc) AS scheme_disc,
       sum(special_disc) AS special_disc,
       sum(db_disc) AS db_disc,
       sum(cash_disc) AS cash_disc
FROM trade_lines l
JOIN business_calendar ON cal_date = doc_date
LEFT JOIN distributors USING (distributor_id)
LEFT JOIN skus USING (sku_id)
WHERE kind = 'sale'
GROUP BY ALL
