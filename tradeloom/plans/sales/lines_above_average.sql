SELECT line_id, distributor_id, sku_id, qty, avg(qty) OVER pair AS pair_avg, avg(qty) OVER () AS overall_avg
FROM trade_lines
WHERE kind = 'sale' AND qty IS NOT NULL
WINDOW pair AS (PARTITION BY distributor_id, sku_id)
QUALIFY qty * count(*) OVER pair > sum(qty) OVER pair AND qty * count(*) OVER () > sum(qty) OVER ()
