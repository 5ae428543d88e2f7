WITH live AS (
    SELECT sku_id, planning_enabled = 'Y' AS enabled, coalesce(planning_sku_id, nullif(parent_id, 0), sku_id) AS target
    FROM skus
    WHERE active = 'Y' AND deleted <> 'Y'
), planned AS (
    SELECT sku_id FROM live WHERE enabled AND sku_id IN (SELECT target FROM live WHERE enabled)
)
SELECT sku_id, target AS planning_sku_id FROM live WHERE target IN (FROM planned)
UNION
SELECT sku_id, sku_id FROM planned
