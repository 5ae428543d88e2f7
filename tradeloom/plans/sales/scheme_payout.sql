SELECT line_id, entry_no::INT AS entry_no, biz_year, biz_month, distributor_id, retailer_code, doc_no, sku_id,
       strftime(doc_date, '%Y%m%d') AS invoice_day,
       payout.scheme_code, payout.scheme_type, payout.amount, payout.claimable
FROM (SELECT *, unnest(payouts) AS payout, generate_subscripts(payouts, 1) AS entry_no FROM trade_lines)
JOIN business_calendar ON cal_date = payout.run_started_at::DATE
