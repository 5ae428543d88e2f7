SELECT retailer_id, r.distributor_id, status, d.distributor_id IS NOT NULL AS in_view, distributor_name
FROM retailers r LEFT JOIN distributors d ON r.distributor_id = d.distributor_id
WHERE d.distributor_id IS NULL OR (status = 0 OR active = 'N') IS NOT TRUE
