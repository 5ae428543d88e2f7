WITH source AS (FROM {{last_retailer_changes}} WHERE op <> 'D')
SELECT retailer_id, if(retailer_id IN (SELECT retailer_id FROM retailers), 'update', 'insert') AS merge_action,
       distributor_id, retailer_code, retailer_name, email, mobile, status
FROM source
UNION ALL
SELECT retailer_id, 'delete', distributor_id, retailer_code, retailer_name, email, mobile, status
FROM retailers
WHERE retailer_id NOT IN (SELECT retailer_id FROM source)
