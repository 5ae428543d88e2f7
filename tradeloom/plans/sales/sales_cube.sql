SELECT (4 * grouping(region_code) + 2 * grouping(channel) + grouping(brand))::INT AS level_id,
       region_code, channel, brand,
       concat(grouping(region_code), grouping(channel), grouping(brand)) AS level_bits,
       count(*) AS line_count,
       sum(qty)::BIGINT AS qty,
       sum(gross) AS gross
FROM trade_lines
LEFT JOIN distributors USING (distributor_id)
LEFT JOIN skus USING (sku_id)
WHERE kind = 'sale'
GROUP BY CUBE (region_code, channel, brand)
HAVING count(*) > 0
