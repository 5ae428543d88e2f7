SELECT retailer_id, distributor_id, retailer_code, retailer_name, email, mobile, status, change_id AS last_change_id
FROM {{last_retailer_changes}}
WHERE op <> 'D'
UNION ALL
SELECT retailer_id, distributor_id, retailer_code, retailer_name, email, mobile, status, NULL
FROM retailers
WHERE retailer_id NOT IN (SELECT retailer_id FROM retailer_feed)
