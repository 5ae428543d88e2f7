SELECT distributor_id, unnest((SELECT list(DISTINCT planning_sku_id) FROM {{planning_sku_map}})) AS sku_id
FROM {{due_distributors}}
