SELECT retailer_id, distributor_id, retailer_code, count(line_id) AS line_count,
       coalesce(sum(qty * rate + tax), 0) AS amount
FROM retailers
LEFT JOIN (FROM {{account_lines}} WHERE kind = 'sale' AND account_list = 'transfer')
    USING (distributor_id, retailer_code)
WHERE key_account = 'Y' AND account_active = 'Y' AND transferred = 'Y'
GROUP BY ALL
