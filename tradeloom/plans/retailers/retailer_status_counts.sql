SELECT CASE active WHEN 'Y' THEN 'active' WHEN 'N' THEN 'inactive' ELSE 'unknown' END AS distributor_status,
       status, count(*) AS retailer_count, count(DISTINCT distributor_id) AS distributor_count
FROM retailers LEFT JOIN distributors USING (distributor_id)
GROUP BY ALL
