WITH newest AS (
    SELECT sku_id, entry.mapped_code
    FROM (SELECT sku_id, unnest(mappings) AS entry FROM skus)
    QUALIFY entry.modified_at = max(entry.modified_at) OVER (PARTITION BY sku_id)
)
SELECT line_id, mapped_code, biz_year, biz_month, if(d.active = 'Y', d.region_code, NULL) AS region_code,
       distributor_id, doc_no, sku_id, sku_name, qty, gross
FROM trade_lines
JOIN business_calendar ON cal_date = doc_date
LEFT JOIN distributors d USING (distributor_id)
LEFT JOIN skus USING (sku_id)
LEFT JOIN newest USING (sku_id)
WHERE kind = 'salvage'
