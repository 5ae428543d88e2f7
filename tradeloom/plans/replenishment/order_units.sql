WITH defaults AS (
    SELECT sku_id, coalesce(nullif(planning_unit, ''), nullif(sale_unit, ''), nullif(base_unit, '')) AS unit
    FROM skus
    WHERE sku_id IN (
        SELECT sku_id
        FROM (FROM plan_inputs WHERE kind = 'override' UNION ALL FROM {{latest_demand}})
        JOIN {{due_distributors}} USING (distributor_id)
    )
), flags AS (
    SELECT sku_id, unit AS default_unit, if(unit = 'PC' OR listed_ratio <> 0, 'N', 'U') AS flag
    FROM defaults LEFT JOIN {{piece_ratios}} USING (sku_id, unit)
), own AS (
    SELECT distributor_id, sku_id, arg_max(unit, input_id) AS own_unit
    FROM plan_inputs WHERE kind = 'unit' AND unit IS NOT NULL
    GROUP BY ALL
), chosen AS (
    SELECT distributor_id, sku_id, coalesce(own_unit, default_unit) AS unit, coalesce(flag, 'P') AS exception_flag
    FROM {{blank_order_lines}} LEFT JOIN flags USING (sku_id) LEFT JOIN own USING (distributor_id, sku_id)
)
SELECT distributor_id, sku_id, unit, if(unit = 'PC', 1, listed_ratio)::DECIMAL(12, 3) AS ratio, exception_flag
FROM chosen LEFT JOIN {{piece_ratios}} USING (sku_id, unit)
