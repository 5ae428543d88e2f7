SELECT c_custkey AS customer_id, c_name AS customer_name, n_nationkey AS zone_code, n_name AS zone_name,
       r_regionkey AS region_code, r_name AS region_name
FROM customer
JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
