WITH loaded AS (
    SELECT retailer_id, distributor_id, retailer_code, retailer_name, 'master' AS origin FROM retailers
    UNION ALL
    SELECT retailer_id, distributor_id, retailer_code, retailer_name, 'feed'
    FROM retailer_feed ANTI JOIN retailers USING (retailer_id)
    WHERE op = 'I'
    QUALIFY row_number() OVER (PARTITION BY retailer_id ORDER BY created_at, change_id) = 1
)
FROM loaded
UNION ALL
SELECT (SELECT greatest(max(retailer_id), 0) FROM loaded) + row_number() OVER (ORDER BY min(line_id)),
       distributor_id, retailer_code, NULL, 'trade'
FROM trade_lines ANTI JOIN loaded USING (distributor_id, retailer_code)
WHERE retailer_code IS NOT NULL
GROUP BY distributor_id, retailer_code
