WITH own AS (
    SELECT distributor_id, sku_id, sum(qty) AS sold FROM trade_lines WHERE kind = 'sale' AND qty > 0 GROUP BY ALL
), network AS (
    SELECT sku_id, sum(sold) AS all_sold FROM own GROUP BY ALL
), returns AS (
    SELECT distributor_id, sum(greatest(qty, 0) + greatest(unsaleable_qty, 0)) AS returned
    FROM trade_lines WHERE kind = 'return' GROUP BY ALL
), mixes AS (
    SELECT distributor_id, sum(sold)::BIGINT AS sold_pieces, sum(sold * all_sold) AS product,
           sum(sold * sold) AS square, (SELECT sum(all_sold * all_sold) FROM network) AS network_square
    FROM own JOIN network USING (sku_id)
    GROUP BY distributor_id
)
SELECT distributor_id, sold_pieces, coalesce(returned, 0)::BIGINT AS returned_pieces,
       CASE WHEN product * product = square * network_square THEN 0
            ELSE acos(least(product / (sqrt(square) * sqrt(network_square)), 1)) END AS mix_angle,
       asin(sqrt(returned_pieces / (sold_pieces + returned_pieces))) AS return_angle
FROM mixes LEFT JOIN returns USING (distributor_id)
