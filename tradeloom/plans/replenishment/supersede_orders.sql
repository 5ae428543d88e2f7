WITH headers AS (
    SELECT *, row_number() OVER (ORDER BY run, distributor_id) AS order_id
    FROM (
        SELECT *, 1 AS run, 'snapshot' AS stock_source FROM distributors
        WHERE active = 'Y' AND planning_enabled = 'Y' AND list_contains(order_dates, DATE '2019-11-20')
        UNION ALL
        SELECT *, 2, 'upload' FROM distributors
        WHERE distributor_id IN (SELECT distributor_id FROM stock_reports WHERE kind = 'upload' AND processed = 'N')
    )
)
SELECT order_id, distributor_id, stock_source,
       if(lead(order_id) OVER same_distributor IS NULL, 'N', 'Y') AS cancelled,
       lead(order_id) OVER same_distributor AS superseded_by,
       (
           SELECT max(reported_at) FROM stock_reports s WHERE kind = 'snapshot' AND s.distributor_id = h.distributor_id
       ) AS stock_at,
       outstanding
FROM headers h
WINDOW same_distributor AS (PARTITION BY distributor_id ORDER BY run)
