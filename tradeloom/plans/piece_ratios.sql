SELECT sku_id, entry.from_unit AS unit, entry.ratio AS listed_ratio
FROM (SELECT sku_id, unnest(unit_ratios) AS entry, generate_subscripts(unit_ratios, 1) AS entry_no FROM skus)
WHERE entry.to_unit = 'PC'
QUALIFY row_number() OVER (PARTITION BY sku_id, entry.from_unit ORDER BY entry_no) = 1
