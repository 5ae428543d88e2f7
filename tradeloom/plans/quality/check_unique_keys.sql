SELECT constraint_name, key_value, count(*) AS row_count
FROM (
    SELECT 'pk_billing' AS constraint_name, doc_no || '|' || line_no AS key_value FROM billing_lines
    UNION ALL SELECT 'pk_feed', change_id::VARCHAR FROM retailer_feed
    UNION ALL SELECT 'pk_guid', lower(rtrim(row_guid, ' ')) FROM retailers
    UNION ALL SELECT 'uq_email', lower(rtrim(email, ' ')) FROM retailers
)
GROUP BY constraint_name, key_value
HAVING count(*) > 1 OR key_value IS NULL AND constraint_name LIKE 'pk%'
