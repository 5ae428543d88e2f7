SELECT l.*, doc_date - dayofweek(doc_date)::INT AS week_start, account_list, category, confirmed
FROM trade_lines l
JOIN (
    SELECT *, 'key' AS account_list,
           CASE confirm_flag WHEN 'C' THEN 'Y' WHEN 'U' THEN 'N' ELSE confirm_flag END AS confirmed
    FROM retailers WHERE key_account = 'Y' AND account_active = 'Y'
    UNION ALL
    SELECT *, 'transfer', confirm_flag FROM retailers WHERE transferred = 'Y'
) USING (distributor_id, retailer_code)
WHERE sku_id IN (SELECT sku_id FROM skus)
