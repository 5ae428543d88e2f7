SELECT (SELECT coalesce(max(retailer_id), 0) FROM retailers) + row_number() OVER (ORDER BY created_at, change_id)
           AS new_retailer_id,
       change_id, distributor_id, retailer_code, retailer_name
FROM (
    FROM retailer_feed ANTI JOIN retailers USING (distributor_id, retailer_code)
    WHERE op = 'I'
    QUALIFY row_number() OVER (PARTITION BY distributor_id, retailer_code ORDER BY created_at, change_id) = 1
)
