SELECT table_name, count(loaded_at) AS row_count, min(loaded_at) AS first_at, max(loaded_at) AS last_at,
       count(DISTINCT loaded_at::DATE) AS load_days
FROM (
    SELECT unnest([
        'trade_lines', 'billing_lines', 'retailers', 'retailer_feed', 'claim_lines', 'stock_reports', 'inbox_records'
    ]) AS table_name
)
LEFT JOIN (
    SELECT 'trade_lines' AS table_name, created_at AS loaded_at FROM trade_lines
    UNION ALL SELECT 'billing_lines', created_at FROM billing_lines
    UNION ALL SELECT 'retailers', created_at FROM retailers
    UNION ALL SELECT 'retailer_feed', created_at FROM retailer_feed
    UNION ALL SELECT 'claim_lines', created_at FROM claim_lines
    UNION ALL SELECT 'stock_reports', reported_at FROM stock_reports
    UNION ALL SELECT 'inbox_records', received_at FROM inbox_records
) USING (table_name)
GROUP BY table_name
