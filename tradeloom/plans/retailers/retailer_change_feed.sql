WITH earlier AS (
    SELECT retailer_id, retailer_name, email, mobile, status FROM retailers
), later AS (
    SELECT retailer_id, retailer_name, email, mobile, status FROM {{retailers_after_feed}}
), images AS (
    SELECT *, 'deleted' AS image, if(retailer_id IN (SELECT retailer_id FROM later), 'update', 'delete') AS change_type
    FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT *, 'inserted', if(retailer_id IN (SELECT retailer_id FROM earlier), 'update', 'insert')
    FROM (FROM later EXCEPT FROM earlier)
)
SELECT retailer_id, image, change_type, retailer_name, email, mobile, status,
       concat('Retailer ', retailer_id, ': row ', image, ' by ', change_type) AS message
FROM images
