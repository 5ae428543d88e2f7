WITH brands AS (
    SELECT brand, count(*) AS active_skus FROM skus WHERE active = 'Y' AND brand IS NOT NULL GROUP BY brand
), sold AS (
    SELECT DISTINCT distributor_id, brand FROM trade_lines JOIN skus USING (sku_id) WHERE kind = 'sale'
), offered AS (
    SELECT distributor_id, unnest((SELECT list(brand) FROM brands)) AS brand FROM distributors WHERE active = 'Y'
)
SELECT distributor_id, brand, active_skus,
       (SELECT count(*) FROM sold WHERE sold.brand = brands.brand) AS selling_distributors
FROM (FROM offered EXCEPT FROM sold) JOIN brands USING (brand)
