WITH changes AS (
    SELECT change_id, retailer_id, op, created_at,
           [retailer_name, email, mobile, status::VARCHAR] AS image,
           lag(op) OVER history AS previous_op,
           lag([retailer_name, email, mobile, status::VARCHAR]) OVER history AS previous_image
    FROM (SELECT DISTINCT * FROM retailer_feed)
    WINDOW history AS (PARTITION BY retailer_id ORDER BY created_at, change_id)
), cells AS (
    SELECT change_id, unnest(['retailer_name', 'email', 'mobile', 'status']) AS column_name, c.retailer_id,
           unnest(coalesce(previous_image, [retailer_name, email, mobile, status::VARCHAR])) AS old_value,
           unnest(image) AS new_value,
           c.created_at AS changed_at
    FROM changes c LEFT JOIN retailers r ON r.retailer_id = c.retailer_id
    WHERE op = 'U' AND (previous_op <> 'D' OR previous_op IS NULL AND r.retailer_id IS NOT NULL)
)
FROM cells WHERE old_value IS DISTINCT FROM new_value
