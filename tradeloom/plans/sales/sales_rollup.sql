WITH placed AS (
    SELECT distributor_id, retailer_code, gross,
           coalesce(region_code, 'UNKNOWN') AS r,
           coalesce(zone_code, 'UNKNOWN') AS z,
           coalesce(territory_code, 'UNKNOWN') AS t
    FROM trade_lines LEFT JOIN distributors USING (distributor_id)
    WHERE kind = 'sale'
)
SELECT (3 - grouping(r) - grouping(z) - grouping(t))::INT AS depth,
       if(grouping(r) = 1, 'ALL', r) AS region_code,
       if(grouping(z) = 1, 'ALL', z) AS zone_code,
       if(grouping(t) = 1, 'ALL', t) AS territory_code,
       count(*) AS line_count,
       sum(gross) AS gross,
       count(DISTINCT (distributor_id, retailer_code)) FILTER (retailer_code IS NOT NULL) AS retailer_count
FROM placed
GROUP BY ROLLUP (r, z, t)
HAVING count(*) > 0
