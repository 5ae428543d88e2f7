WITH sales AS (
    SELECT *, doc_date BETWEEN DATE '2019-10-22' AND DATE '2019-11-20' AS recent FROM trade_lines WHERE kind = 'sale'
)
SELECT retailer_id, distributor_id, retailer_code,
       NOT EXISTS (
           FROM sales s WHERE recent AND s.distributor_id = r.distributor_id AND s.retailer_code IS NULL
       ) AS certain,
       (
           SELECT max(doc_date) FROM sales s
           WHERE s.distributor_id = r.distributor_id AND s.retailer_code = r.retailer_code
             AND doc_date < DATE '2019-10-22'
       ) AS last_sale_date
FROM retailers r
WHERE NOT EXISTS (
    FROM sales s WHERE recent AND s.distributor_id = r.distributor_id AND s.retailer_code = r.retailer_code
)
