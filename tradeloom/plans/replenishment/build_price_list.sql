SELECT state_code, sku_id, price.valid_from, price.rate, price.pack_price, distributor_count,
       DATE '2019-11-20' AS priced_on
FROM (SELECT sku_id, unnest(prices) AS price, generate_subscripts(prices, 1) AS entry_no FROM skus)
JOIN (SELECT state_code, count(*) AS distributor_count FROM distributors GROUP BY ALL) ON price.state_code = state_code
WHERE price.valid_from <= DATE '2019-11-20'
QUALIFY row_number() OVER (PARTITION BY state_code, sku_id ORDER BY price.valid_from DESC, entry_no) = 1
