SELECT 'line_distributor' AS constraint_name, line_id AS row_id
FROM trade_lines ANTI JOIN distributors USING (distributor_id)
UNION ALL
SELECT 'line_sku', line_id FROM trade_lines ANTI JOIN skus USING (sku_id)
UNION ALL
SELECT 'line_retailer', line_id FROM trade_lines ANTI JOIN retailers USING (distributor_id, retailer_code)
WHERE retailer_code IS NOT NULL
UNION ALL
SELECT 'retailer_distributor', retailer_id FROM retailers ANTI JOIN distributors USING (distributor_id)
UNION ALL
SELECT 'claim_distributor', activity_id FROM claim_lines ANTI JOIN distributors USING (distributor_id)
UNION ALL
SELECT 'staff_manager', staff_id FROM staff WHERE manager_id NOT IN (SELECT staff_id FROM staff)
