WITH earlier AS (
    SELECT distributor_id, retailer_code, sku_id FROM trade_lines
    WHERE kind = 'sale' AND doc_date BETWEEN DATE '2018-04-01' AND DATE '2019-03-31'
), later AS (
    SELECT distributor_id, retailer_code, sku_id FROM trade_lines
    WHERE kind = 'sale' AND doc_date BETWEEN DATE '2019-04-01' AND DATE '2020-03-31'
)
SELECT distributor_id,
       count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'lost') AS lost,
       count(*) FILTER (fate = 'gained') AS gained,
       count(*) FILTER (fate = 'either') AS either_count,
       count(*) FILTER (fate = 'line') AS line_count
FROM (
    SELECT distributor_id, 'kept' AS fate FROM (FROM earlier INTERSECT FROM later)
    UNION ALL SELECT distributor_id, 'lost' FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT distributor_id, 'gained' FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT distributor_id, 'either' FROM (FROM earlier UNION FROM later)
    UNION ALL SELECT distributor_id, 'line' FROM (FROM earlier UNION ALL FROM later)
)
GROUP BY distributor_id
