SELECT *,
       row_number() OVER overall AS row_no,
       rank() OVER (ORDER BY pieces DESC) AS rank_no,
       dense_rank() OVER (ORDER BY pieces DESC) AS dense_rank_no,
       (ntile(11) OVER overall)::INT AS band,
       (ntile(3) OVER (PARTITION BY distributor_id ORDER BY pieces DESC, retailer_code))::INT AS distributor_band
FROM (
    SELECT distributor_id, retailer_code, sum(coalesce(qty, 0))::BIGINT AS pieces
    FROM trade_lines
    WHERE kind = 'sale' AND retailer_code IS NOT NULL
    GROUP BY ALL
)
WINDOW overall AS (ORDER BY pieces DESC, distributor_id, retailer_code)
