WITH allocations AS (
    SELECT distributor_id, sku_id, biz_year, biz_month, planning_sku_id, coalesce(allocated_qty, 0) AS allocated_qty
    FROM plan_inputs LEFT JOIN skus USING (sku_id)
    WHERE kind = 'allocation' AND biz_year IS NOT NULL AND biz_month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY distributor_id, sku_id, biz_year, biz_month ORDER BY input_id DESC) = 1
), used AS (
    SELECT distributor_id, biz_year, biz_month, planning_sku_id, invoiced_qty AS invoiced,
           if(active = 'Y' AND deleted = 'N', returned_qty, 0) AS returned
    FROM plan_inputs JOIN skus USING (sku_id)
    WHERE kind = 'invoiced'
)
SELECT distributor_id, sku_id, biz_year, biz_month, allocated_qty,
       coalesce(sum(invoiced), 0)::BIGINT AS invoiced_qty,
       coalesce(sum(returned), 0)::BIGINT AS returned_qty,
       allocated_qty - (invoiced_qty - returned_qty) AS remaining
FROM allocations LEFT JOIN used USING (distributor_id, biz_year, biz_month, planning_sku_id)
GROUP BY distributor_id, sku_id, biz_year, biz_month, allocated_qty
