SELECT rep_id, week_start, coalesce(first_name, middle_name, last_name) AS rep_name,
       sum(qty * rate + tax) AS total_sales,
       count(DISTINCT distributor_id) AS distributor_count
FROM {{account_lines}}
JOIN (SELECT DISTINCT distributor_id, rep_id FROM retailers WHERE rep_id <> 0) USING (distributor_id)
LEFT JOIN staff ON staff_id = rep_id
WHERE kind = 'sale' AND doc_date <= DATE '2019-11-16'
GROUP BY ALL
