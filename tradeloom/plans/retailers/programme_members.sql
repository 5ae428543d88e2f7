WITH latest AS (
    SELECT *, lower(rtrim(entry.attr_name, ' ')) AS programme
    FROM (SELECT *, unnest(attributes) AS entry FROM retailer_feed)
    WHERE entry.attr_name IS NOT NULL
    QUALIFY created_at = max(created_at) OVER (PARTITION BY distributor_id, retailer_code, programme)
)
SELECT DISTINCT change_id, programme, distributor_id, retailer_code, created_at, region_code, zone_code
FROM latest JOIN distributors USING (distributor_id)
WHERE lower(rtrim(entry.attr_value, ' ')) = 'yes' AND region_code IS NOT NULL AND zone_code IS NOT NULL
